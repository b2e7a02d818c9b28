"""Jobs over site visits that showed an advertisement (table ``ad_visits``).

Visits are re-delivered now and then; rows with an equal ``visit_id`` are
copies and count once.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.ml.evaluation import confusion_matrix
from quern.ml.features import split_by_key
from quern.ml.models import classifier_pipeline
from quern.operators.dedupe import first_per_key
from quern.operators.missing import drop_missing_any
from quern.session import job_dir, source_job_dir
from quern.sources.tables import path_exists, read_table, table_path
from quern.streaming.tables import read_newest, write_change

CLICK_FEATURES = ["daily_time_on_site", "age", "area_income", "daily_internet_usage", "hour", "male"]
VISIT_SCHEMA = ("visit_id long, daily_time_on_site double, age int, area_income double, daily_internet_usage double, male int, "
                "visited_at timestamp_ntz")
VISITS = "(SELECT DISTINCT ON (visit_id) * FROM ad_visits)"


def visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_per_key(read_table(spark, base_dir, "ad_visits"), ["visit_id"])


def click_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits, clicks and click rate for each hour of the day."""
    df = visits(spark, base_dir)
    g = df.groupBy(F.hour("visited_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_visits"), F.count_if(F.col("clicked") == 1).alias("n_clicks"))
    return g.withColumn("click_rate", F.col("n_clicks") / F.col("n_visits"))


CLICK_RATE_BY_HOUR_SQL = f"""
SELECT CAST(hour(visited_at) AS INTEGER) AS hour, count(*) AS n_visits,
       count(*) FILTER (WHERE clicked = 1) AS n_clicks,
       count(*) FILTER (WHERE clicked = 1) / count(*) AS click_rate
FROM {VISITS} GROUP BY ALL
"""


def rule_confusion_matrix(spark: SparkSession, base_dir: str, usage_below: float = 180.0) -> DataFrame:
    """Confusion matrix and accuracy of the fixed rule 'clicks when internet usage < 180'."""
    df = visits(spark, base_dir)
    pred = df.select(F.col("clicked").cast("int").alias("actual"),
                     F.when(F.col("daily_internet_usage") < usage_below, 1).otherwise(0).alias("predicted"))
    return confusion_matrix(pred)


RULE_CONFUSION_MATRIX_SQL = f"""
WITH p AS (SELECT clicked AS actual, CASE WHEN daily_internet_usage < 180 THEN 1 ELSE 0 END AS predicted
           FROM {VISITS}),
g AS (SELECT a, b FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(b))
SELECT CAST(g.a AS INTEGER) AS actual, CAST(g.b AS INTEGER) AS predicted,
       (SELECT count(*) FROM p WHERE p.actual = g.a AND p.predicted = g.b) AS n,
       (SELECT avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) FROM p) AS accuracy
FROM g
"""


def ad_click_classifier(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        seed: int = 12345, train_share: float = 0.7) -> DataFrame:
    """Unregularised logistic click model on behaviour and visit hour; held-out confusion matrix.

    Rows missing any model input are dropped; the split is a seeded hash of
    visit_id; test predictions are written keyed by visit_id.
    """
    root = job_dir(spark, "ad_click_classifier", base_dir, out_dir)
    df = visits(spark, base_dir).withColumn("hour", F.hour("visited_at"))
    df = drop_missing_any(df.select("visit_id", *CLICK_FEATURES, F.col("clicked").alias("label")),
                          [*CLICK_FEATURES, "label"])
    train, test = split_by_key(df, "visit_id", seed, train_share)
    model = classifier_pipeline(CLICK_FEATURES).fit(train)
    pred = model.transform(test).select("visit_id", F.col("label").cast("int").alias("actual"),
                                        F.col("prediction").cast("int").alias("predicted"))
    pred.write.mode("overwrite").parquet(f"{root}/test_predictions")
    return confusion_matrix(spark.read.parquet(f"{root}/test_predictions"))


def write_click_model(spark: SparkSession, base_dir: str, path: str, cutoff: str) -> None:
    """Fit the click model on all visits before ``cutoff`` and save it with its feature preparation."""
    hour = SQLTransformer(statement="SELECT *, hour(visited_at) AS hour FROM __THIS__")
    seen = visits(spark, base_dir).where(F.col("visited_at") < F.lit(cutoff).cast("timestamp_ntz")).withColumnRenamed("clicked", "label")
    known = drop_missing_any(seen, [*(c for c in CLICK_FEATURES if c != "hour"), "label"])
    Pipeline(stages=[hour, classifier_pipeline(CLICK_FEATURES)]).fit(known).write().overwrite().save(path)


def score_arriving_visits(spark: SparkSession, source: str, model_path: str, out_dir: str, cutoff: str,
                          max_files_per_trigger: int = 1000) -> DataFrame:
    """Score the visits from ``cutoff`` on in all files that are new at ``source``; returns all scores so far.

    A restart goes on where the last run stopped.  Repeated visits get the same score again and count once.
    """
    model = PipelineModel.load(model_path)
    arriving = spark.readStream.schema(VISIT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    due = drop_missing_any(arriving.where(F.col("visited_at") >= F.lit(cutoff).cast("timestamp_ntz")),
                           [c for c in CLICK_FEATURES if c != "hour"])
    scored = model.transform(due).select("visit_id", "visited_at", vector_to_array("probability")[1].alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))

    def write(batch: DataFrame, number: int) -> None:
        write_change(batch.dropDuplicates(["visit_id"]), f"{out_dir}/table", number)

    (scored.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return read_newest(spark, f"{out_dir}/table", ["visit_id"])


def score_visits_stream(spark: SparkSession, base_dir: str, cutoff: str = "2023-10-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Fit and save the click model once, then score the visits that arrive after ``cutoff`` as a stream."""
    source = table_path(base_dir, "ad_visits") + "*"
    root = source_job_dir(spark, "score_visits_stream", f"{source}|{cutoff}", out_dir)
    if not path_exists(spark, f"{root}/model/metadata"):
        write_click_model(spark, base_dir, f"{root}/model", cutoff)
    return score_arriving_visits(spark, source, f"{root}/model", f"{root}/scores", cutoff)
