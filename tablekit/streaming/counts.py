"""Running counts over arriving files, published as a change log.

A streaming aggregate keeps its per-key state in the checkpoint directory
together with the offsets of the files already read, so a stopped job
restarts where it left off: no file is read twice and none is skipped.

Every micro-batch publishes only the keys whose count changed (output mode
``update``) into its own folder ``<output>/batch=<id>``. Re-running a batch
after a failure rewrites the same folder with the same rows, so publishing is
idempotent. The current counts are, per key, the row of the latest batch
that mentions it (:func:`published_counts`).

State holds one row per key (per airline, per course, or a single global
count), so it stays small however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import AnalysisException

BATCH_COLUMN = "batch"


def _publisher(output_dir: str):
    root = output_dir.rstrip("/")

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/{BATCH_COLUMN}={batch_id}")

    return publish


def start_running_counts(
    events: DataFrame,
    keys: Sequence[str],
    checkpoint_dir: str,
    output_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start counting the rows of a streaming DataFrame per key (or in total).

    ``available_now`` processes every file present, in as many micro-batches
    as the source allows, then stops; otherwise the query runs on a
    ``processing_time`` trigger until stopped.
    """
    counts = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publisher(output_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def published_counts(
    spark: SparkSession, output_dir: str, key_fields: Sequence[StructField]
) -> DataFrame:
    """The current counts: per key, ``n`` from the latest batch that changed it.

    With no key fields this is one row, ``n`` = 0 before anything was published.
    """
    keys = [f.name for f in key_fields]
    schema = StructType([*key_fields, StructField("n", LongType()), StructField(BATCH_COLUMN, LongType())])
    try:
        changes = spark.read.schema(schema).parquet(output_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        changes = spark.createDataFrame([], schema)
    latest = F.max_by(F.col("n"), F.col(BATCH_COLUMN))
    if keys:
        return changes.groupBy(*keys).agg(latest.alias("n"))
    return changes.agg(F.coalesce(latest, F.lit(0)).cast("long").alias("n"))
