"""Labelled sparse samples in LIBSVM text form: ``label index:value index:value ...``.

``parse_svm_text`` parses raw lines with Spark SQL string and array
functions (no Python per row) and separates malformed lines with a reason.
``write_libsvm`` and ``read_libsvm`` move parsed samples to and from Spark's
own LIBSVM reader, which yields sparse vectors (indices become 0-based).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pyspark.ml.linalg import VectorUDT
from quern.operators.joins import join_lookup
from quern.session import cut_lineage

# A finite decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def extract_svm_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """One pass of regular expressions over the raw lines.

    Adds ``_text`` (trimmed line), ``_label_ok``/``_line_ok`` (syntax of the
    label and of the whole line), ``_label``, ``_idx`` (1-based indices) and
    ``_vals``.  Materialise the result before classifying it: otherwise the
    optimiser inlines the extractions into every check that reads them.
    """
    text = F.regexp_replace(F.col(line), r"^[ \t]+|[ \t]+$", "")
    t = df.withColumn("_text", text)
    return t.select(
        *df.columns, "_text",
        F.col("_text").rlike(rf"^{NUMBER}([ \t]|$)").alias("_label_ok"),
        F.col("_text").rlike(rf"^{NUMBER}([ \t]+\d+:{NUMBER})*$").alias("_line_ok"),
        F.regexp_extract("_text", rf"^({NUMBER})", 1).try_cast("double").alias("_label"),
        F.regexp_extract_all("_text", F.lit(r"[ \t](\d+):"), 1).try_cast("array<bigint>").alias("_idx"),
        F.regexp_extract_all("_text", F.lit(rf":({NUMBER})"), 1).try_cast("array<double>").alias("_vals"))


def classify_svm_fields(t: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``reason`` (NULL for a valid line), ``label``, ``indices`` (0-based) and ``values``."""
    inf = F.lit(float("inf"))
    idx_c, vals_c = F.col("_idx"), F.col("_vals")
    finite_vals = ~(F.array_contains(vals_c, inf) | F.array_contains(vals_c, -inf))
    ascending = F.sort_array(F.array_distinct(idx_c)) == idx_c
    reason = (F.when(F.col("_text") == "", F.lit("empty line"))
              .when(~F.col("_label_ok") | F.col("_label").isNull() | (F.abs(F.col("_label")) == inf),
                    F.lit("missing or bad label"))
              .when(~F.col("_line_ok") | idx_c.isNull() | vals_c.isNull(), F.lit("bad index:value pair"))
              .when(F.coalesce(F.array_min(idx_c) < 1, F.lit(False)), F.lit("index below 1"))
              .when(F.coalesce(F.array_max(idx_c) > F.lit(2147483647), F.lit(False)), F.lit("index too large"))
              .when(~finite_vals, F.lit("value not finite"))
              .when(~ascending, F.lit("indices not strictly ascending")))
    ok = reason.isNull()
    return t.select(
        *columns, reason.alias("reason"),
        F.when(ok, F.col("_label")).alias("label"),
        F.when(ok, F.transform(idx_c.cast("array<int>"), lambda i: i - 1)).alias("indices"),
        F.when(ok, vals_c).alias("values"))


def parse_svm_text(df: DataFrame, line: str = "line", materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into parsed samples and quarantined lines.

    Spaces and tabs at either end are ignored; tokens are separated by runs
    of them.  A valid line is a finite label, then ``i:v`` pairs with integer
    i >= 1, finite v and strictly ascending i.  Parsed rows keep every input
    column plus ``label``, ``indices`` (i - 1) and ``values``; quarantined
    rows keep every input column plus ``reason``.

    One regular expression checks the whole line; indices and values are
    pulled out with ``regexp_extract_all`` and checked with array functions
    (strictly ascending means sorting and de-duplicating changes nothing).
    The extraction is checkpointed once, and both outputs read from it.
    """
    fields = extract_svm_fields(df, line)
    if materialize:
        fields = cut_lineage(fields)
    tagged = classify_svm_fields(fields, df.columns)
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull()).drop("label", "indices", "values")
    return good, bad


def with_width(parsed: DataFrame, group: str) -> DataFrame:
    """Add ``width`` = the largest 1-based index over the parsed rows of each group (0 if none).

    There are few groups, so every task gets all widths.  A join by group would put all rows of a group into one task.
    """
    widths = parsed.groupBy(group).agg(
        F.coalesce(F.max(F.array_max("indices") + 1), F.lit(0)).cast("int").alias("width"))
    return join_lookup(parsed, F.broadcast(widths), group, how="left", check_unique=False)


def sparse_features(df: DataFrame, path: str, output: str = "features") -> DataFrame:
    """Write ``df`` to ``path`` with a sparse vector column of each row's ``width`` from
    ``indices``/``values``, and return what was written.

    Spark SQL has no constructor for sparse ML vectors.  The vector's fields are therefore
    written as a struct and read back under a schema that declares them a vector, which
    needs no Python.  Fits read their samples many times, so they want them stored anyway.
    """
    fields = F.struct(F.lit(0).cast("byte").alias("type"), F.col("width").cast("int").alias("size"),
                      F.col("indices").cast("array<int>").alias("indices"), F.col("values").cast("array<double>").alias("values"))
    df.withColumn(output, fields).write.mode("overwrite").parquet(path)
    schema = StructType([*(f for f in df.schema if f.name != output), StructField(output, VectorUDT())])
    return df.sparkSession.read.schema(schema).parquet(path)


def libsvm_lines(parsed: DataFrame) -> Column:
    """Text of a parsed sample in LIBSVM form (1-based indices)."""
    pairs = F.transform(F.arrays_zip("indices", "values"),
                        lambda p: F.concat((p["indices"] + 1).cast("string"), F.lit(":"), p["values"].cast("string")))
    return F.concat_ws(" ", F.col("label").cast("string"), F.concat_ws(" ", pairs))


def write_libsvm(parsed: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write parsed samples as LIBSVM text files (overwriting), optionally one folder per
    value of ``partition_by`` (e.g. ``dataset=regression``)."""
    keep = [partition_by] if partition_by else []
    out = parsed.select(*keep, F.trim(libsvm_lines(parsed)).alias("value")).write.mode("overwrite")
    if partition_by:
        out = out.partitionBy(partition_by)
    out.text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read LIBSVM text with Spark's reader: ``label`` double, ``features`` sparse vector.

    Giving ``num_features`` skips the pass that finds the width.
    """
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", int(num_features))
    return reader.load(path)
