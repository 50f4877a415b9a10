"""Session settings suited to large inputs.

The library never changes a session's settings itself; these are the ones
its plans are written for, for callers who build their own session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and partition counts from measured sizes:
# small sides become broadcasts, tiny shuffle partitions are merged, and
# skewed join partitions are split. Shuffle partitions start high and are
# coalesced towards the advisory size, so one setting fits many input sizes.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "tablekit",
    shuffle_partitions: int = 2000,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`SCALE_CONF`.

    ``shuffle_partitions`` is the starting count that adaptive execution
    coalesces; ``checkpoint_dir`` should be a folder every executor can reach
    (for example on the cluster's object store), used to cut long lineages.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**SCALE_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
