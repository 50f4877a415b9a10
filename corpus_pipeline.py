"""Turn a table of documents into token ids for training, stage by stage.

``run(spark, tables_dir)`` applies all of ``STAGES`` to the documents table. Each
stage reads what the one before it wrote, so a lost executor or a failed stage
never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.checkpoints import new_path
from tablekit.llm.bpe import ID_TYPE, encode_texts, vocabulary_path
from tablekit.llm.common import held_out
from tablekit.llm.language_id import UNKNOWN, fit_language_model, language_of
from tablekit.llm.mixing import mix_sources, repeat_by_copies
from tablekit.llm.pretokens import load_ranks
from tablekit.llm.simhash import drop_near_duplicates
from tablekit.llm.toxicity import fit_toxicity_model, toxicity_of
from tablekit.sources.tables import load_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no letters, or several languages equally likely."""
    found = language_of(F.col("text"), fit_language_model(docs.filter(~held_out(F.col("doc_id")))))
    return docs.filter((found["lang_pred"] != UNKNOWN) & ~found["ambiguous"])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more."""
    labels = load_table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    return docs.filter(toxicity_of(F.col("text"), fit_toxicity_model(docs, labels)) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample and repeat documents until each source has its share of the words."""
    # Whole rows travel in one column, so that none of theirs is taken for one that the mix adds.
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("_row"))
    return repeat_by_copies(mix_sources(rows)).select("_row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens): the token ids of every text, little-endian unsigned 32-bit."""
    encoded = encode_texts(docs, load_ranks(spark, vocabulary_path()))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / ID_TYPE.itemsize).cast("long"))


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage; every stage is written to the shared folder and read again."""
    docs = load_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = new_path(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
