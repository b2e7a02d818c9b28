"""Reading the project tables.

Each table is one Parquet dataset under a base folder, ``<base>/<name>.parquet``.
Reads are lazy and column-pruned by Catalyst: a job that selects two columns
reads two columns, and comparison filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir``; with ``schema`` no footer inference is needed."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``, in any file system that Spark reads."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException:
        return False
    return True


# Declared schemas for jobs that must not infer: ingestion and streaming.
RATINGS_SCHEMA = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

DAILY_PRICES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])
