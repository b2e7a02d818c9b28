"""Jobs over movie reviews that a partner exports as CSV text (table ``review_files``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.plans.ratings import title_to_movie
from quern.session import job_dir
from quern.sources.csv import csv_text_columns, split_csv_texts
from quern.sources.tables import read_table

REVIEW_COLUMNS = ["review_id", "title", "stars", "written_on", "review"]


def review_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """All records as text columns, with ``fault`` where the fields cannot be told apart."""
    found = split_csv_texts(read_table(spark, base_dir, "review_files"), "file_id", "content", REVIEW_COLUMNS)
    wrong = F.when(F.size("fields") != len(REVIEW_COLUMNS), F.lit("wrong number of fields"))
    return found.select("file_id", "fields", F.coalesce("fault", wrong).alias("fault"),
                        *[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(REVIEW_COLUMNS)])


def _whole(name: str, kind: str) -> Column:
    """A text as a whole number, NULL if it is none."""
    return F.when(F.col(name).rlike(r"^[+-]?[0-9]+\z"), F.col(name).try_cast(kind))


def load_review_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per review; malformed records go to ``quarantine`` with a reason."""
    root = job_dir(spark, "load_review_files", base_dir, out_dir)
    day = F.when(F.col("written_on").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("written_on").try_cast("date"))
    typed = review_records(spark, base_dir).select(
        "file_id", "fields", _whole("review_id", "bigint").alias("review_id"), "title", _whole("stars", "int").alias("stars"),
        day.alias("written_on"), "review",
        F.coalesce("fault", F.when(_whole("review_id", "bigint").isNull(), F.lit("review_id is no integer"))
                   .when(F.col("stars").isNotNull() & _whole("stars", "int").isNull(), F.lit("stars is no integer"))
                   .when(F.col("written_on").isNotNull() & day.isNull(), F.lit("written_on is no date"))).alias("reason"))
    typed.where("reason is not null").select("file_id", "fields", "reason").write.mode("overwrite").parquet(f"{root}/quarantine")
    return typed.where("reason is null").select("file_id", *REVIEW_COLUMNS)


def review_stars_by_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews and mean stars per movie, found by its title (NULL: no movie has the title).

    Reviews are added up per title first, so a frequent title meets the dictionary once.
    """
    titles = review_records(spark, base_dir).where("fault is null").groupBy("title").agg(
        F.count(F.lit(1)).alias("n"), F.count(_whole("stars", "int")).alias("rated"), F.sum(_whole("stars", "int")).alias("total"))
    return (titles.join(title_to_movie(spark, base_dir).select("title", "movie_id"), "title", "left")
            .groupBy("movie_id").agg(F.sum("n").alias("n_reviews"), F.sum("rated").alias("n_stars"),
                                     F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_stars")))


def scan_csv_columns(spark: SparkSession, base_dir: str, columns: Sequence[str] = ("title",)) -> DataFrame:
    """Only the chosen columns of the review exports, in file order; a single one is a series."""
    return csv_text_columns(read_table(spark, base_dir, "review_files"), "file_id", "content", REVIEW_COLUMNS, columns)
