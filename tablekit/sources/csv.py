"""CSV sources and sink in the RFC 4180 dialect.

Quotes inside quoted fields are doubled (``escape='"'``); without it Spark
mis-reads doubled quotes. An empty unquoted field is NULL and a quoted ``""``
is the empty string; NaN is written and read as ``NaN``. White space around fields
is kept on both read and write (Spark's writer trims it by default), so
values such as ``"Acme "`` survive a round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablekit.operators.positions import file_order_range
from tablekit.sources.schemas import positional

CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "encoding": "UTF-8",
}

# The codec that comes with Parquet for files ending in .zstd; Hadoop's own needs a native library.
ZSTD = "org.apache.parquet.hadoop.codec.ZstandardCodec"
# At this level it takes about as long as gzip and writes a quarter less.
ZSTD_LEVEL = 9

# Extra options when reading. Spark turns a field equal to ``nullValue`` into
# NULL, and by default both an empty field and a quoted "" equal it. A NUL
# character as ``nullValue`` keeps the two apart: an empty field still reads
# as NULL, while "" reads as the empty string. ``ZSTD`` joins the codecs that
# Hadoop knows.
CSV_READ_OPTIONS = {"nullValue": "\u0000", "io.compression.codecs": ZSTD}


def _reader(spark: SparkSession, header: bool, mode: str, multi_line: bool):
    reader = spark.read.options(**CSV_DIALECT).options(**CSV_READ_OPTIONS).option("header", str(header).lower())
    return reader.option("mode", mode).option("multiLine", str(multi_line).lower())


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | None = None,
    na_values: Sequence[str] = (),
    header: bool = True,
    mode: str = "FAILFAST",
    multi_line: bool = False,
    sampling_ratio: float = 1.0,
    corrupt: str | None = None,
) -> DataFrame:
    """Read CSV files with a header row into a typed table.

    With ``schema`` the header only gives row one to skip and types come from
    the schema (one pass). Without it types are inferred from the values,
    which reads the input once more (``sampling_ratio`` < 1 reads less).
    ``na_values`` are extra tokens read as missing; they need a schema.
    ``mode='FAILFAST'`` stops on a malformed row instead of nulling it. With
    ``mode='PERMISSIVE'`` the schema's string column ``corrupt`` gets its text.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = _reader(spark, header, mode, multi_line)
    if corrupt:
        reader = reader.option("columnNameOfCorruptRecord", corrupt)
    if schema is None:
        if na_values:
            raise ValueError("na_values needs a schema")
        return reader.option("inferSchema", "true").option("samplingRatio", sampling_ratio).csv(paths)
    if not na_values:
        return reader.schema(schema).csv(paths)
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = reader.schema(as_text).csv(paths)
    tokens = [F.lit(t) for t in na_values]
    return raw.select(
        *[
            F.when(~F.col(f.name).isin(*tokens), F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_csv_headerless(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | None = None,
    skip_header: bool = False,
    mode: str = "FAILFAST",
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files naming columns by position: _c0, _c1, ...

    With ``skip_header`` the first line of each file is skipped and never
    used for names. ``schema`` gives the types by position (its names are
    replaced); without it every column is a string.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = _reader(spark, skip_header, mode, multi_line).option("enforceSchema", "true")
    if schema is not None:
        return reader.schema(positional(schema)).csv(paths)
    df = reader.csv(paths)
    return df.toDF(*[f"_c{i}" for i in range(len(df.columns))])


def read_csv_range(
    spark: SparkSession,
    path: str | Sequence[str],
    skip: int,
    n: int | None = None,
    schema: StructType | None = None,
    header: bool = True,
    mode: str = "FAILFAST",
    multi_line: bool = False,
) -> DataFrame:
    """Rows at data positions ``skip`` .. ``skip + n - 1`` in file order, in that order.

    File order is files by path, then lines within a file; the header is not
    a position. All remaining rows when ``n`` is None. The result does not
    depend on how the files are split for reading.
    """
    scan = read_csv(spark, path, schema=schema, header=header, mode=mode, multi_line=multi_line)
    picked = file_order_range(scan, skip, n, name="_position")
    return picked.orderBy("_position").drop("_position")


def write_csv(
    df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists", compression: str = "none", file_rows: int = 0
) -> None:
    """Write CSV files in the dialect the readers expect.

    ``compression`` is ``zstd`` or one of Spark's names for text files, such as ``gzip``.
    A compressed file is read by one task, so ``file_rows`` should then limit the rows of a file
    (0: no limit). The files of a partition follow each other in the order of its rows.
    """
    writer = df.write.options(**CSV_DIALECT).option("header", str(header).lower()).option("maxRecordsPerFile", file_rows)
    writer.option("compression", ZSTD if compression == "zstd" else compression).option("parquet.compression.codec.zstd.level", ZSTD_LEVEL)
    writer.mode(mode).csv(path)
