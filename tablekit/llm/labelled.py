"""A bounded sample of labelled rows for classifiers that are trained on the Spark driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Long texts count more towards the sample's size, which this bounds in characters.
SAMPLE_CHARS = 24_000_000


def labelled_sample(
    docs: DataFrame, label: str, per_label: int, key: str = "doc_id", text: str = "text", max_chars: int = SAMPLE_CHARS
) -> pd.DataFrame:
    """About ``per_label`` rows for each value of ``label``, as (key, text, label).

    Rows are picked by a hash of their key and text, so reruns agree. Rows
    without label or text are left out. Texts stay whole: where their total
    length would pass ``max_chars``, fewer rows are taken. Without any labelled
    text the sample is empty.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label")).dropna(
        subset=["text", "label"]
    )
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("chars"))
    shares = F.broadcast(
        counts.withColumn("labels", F.lit(max(1, counts.count()))).select(
            "label",
            F.least(F.lit(per_label) / F.col("n"), F.lit(max_chars) / F.col("labels") / F.greatest("chars", F.lit(1))).alias("share"),
        )
    )
    draw = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 30)) / F.lit(1 << 30)
    picked = rows.join(shares, "label").filter(draw < F.col("share"))
    return picked.select("key", "text", "label").toPandas().sort_values(["key", "text"], ignore_index=True)
