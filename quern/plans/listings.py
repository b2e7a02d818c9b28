"""Jobs over shop customers and home listings: linear models, tuning and checks of
the regression evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.ml.evaluation import regression_metrics
from quern.ml.features import as_array, assemble, split_by_key
from quern.ml.models import grid_report, tune_linear
from quern.plans.regression import linear_fit_report
from quern.session import job_dir
from quern.sources.tables import read_table

SHOP_FEATURES = ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership"]
HOME_FEATURES = ["avg_area_income", "avg_area_house_age", "avg_area_rooms", "avg_area_bedrooms",
                 "area_population"]
# Regularisation strengths of the price-tuning grid: the seven powers of ten from 10,000 to 0.01.
HOUSING_REG_PARAMS = [10000.0, 1000.0, 100.0, 10.0, 1.0, 0.1, 0.01]


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "home_listings")


def ecommerce_spend_regression(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Elastic-net model of yearly spend on four usage measures: coefficients, RMSE, R²."""
    root = job_dir(spark, "ecommerce_spend_regression", base_dir, out_dir)
    df = read_table(spark, base_dir, "shop_customers")
    return linear_fit_report(spark, df, "customer_id", "yearly_amount_spent", SHOP_FEATURES, root,
                             SHOP_FEATURES)


def housing_price_regression(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Elastic-net model of home price on five area statistics: coefficients, RMSE, R²."""
    root = job_dir(spark, "housing_price_regression", base_dir, out_dir)
    return linear_fit_report(spark, listings(spark, base_dir), "listing_id", "price", HOME_FEATURES, root,
                             HOME_FEATURES)


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five listing statistics as one feature vector (stored as an array) beside the price."""
    df = listings(spark, base_dir).select("listing_id", F.col("price").alias("label"), *HOME_FEATURES) \
        .filter(F.col("label").isNotNull())
    out = assemble(df, HOME_FEATURES, "features", handle_invalid="skip")
    return out.select("listing_id", "label", as_array("features").alias("features"))


ASSEMBLE_FEATURES_SQL = """
SELECT listing_id, price AS label,
       [avg_area_income, avg_area_house_age, avg_area_rooms, avg_area_bedrooms, area_population] AS features
FROM home_listings
WHERE price IS NOT NULL AND avg_area_income IS NOT NULL AND avg_area_house_age IS NOT NULL
  AND avg_area_rooms IS NOT NULL AND avg_area_bedrooms IS NOT NULL AND area_population IS NOT NULL
"""


def group_mean_regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE, R² and MAE of a stand-in prediction: the mean price of listings with the same
    whole number of rooms."""
    df = listings(spark, base_dir).withColumn("rooms", F.floor("avg_area_rooms"))
    means = df.groupBy("rooms").agg(F.avg("price").alias("prediction"))
    pred = df.join(means, "rooms").select(F.col("price").alias("label"), "prediction")
    return regression_metrics(pred)


GROUP_MEAN_REGRESSION_METRICS_SQL = """
WITH p AS (SELECT price, avg(price) OVER (PARTITION BY floor(avg_area_rooms)) AS pred FROM home_listings)
SELECT count(*) AS n, sqrt(avg((price - pred) * (price - pred))) AS rmse,
       1 - sum((price - pred) * (price - pred)) / (var_pop(price) * count(*)) AS r2,
       avg(abs(price - pred)) AS mae
FROM p
"""


def housing_price_tuning(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         seed: int = 12345, train_share: float = 0.7) -> DataFrame:
    """Tune the price model over a 42-point grid by validation R², refit the best on the whole
    training part and write test predictions keyed by listing_id."""
    root = job_dir(spark, "housing_price_tuning", base_dir, out_dir)
    df = listings(spark, base_dir).select("listing_id", F.col("price").alias("label"), *HOME_FEATURES)
    data = assemble(df, HOME_FEATURES, "features", handle_invalid="skip").select("listing_id", "label", "features")
    train, test = split_by_key(data, "listing_id", seed, train_share)
    fitted, grid, est = tune_linear(train, HOUSING_REG_PARAMS, "r2", seed=seed)
    fitted.bestModel.transform(test).select("listing_id", "label", "prediction") \
        .write.mode("overwrite").parquet(f"{root}/test_predictions")
    return grid_report(spark, grid, est, fitted.validationMetrics, "validation_r2", larger_is_better=True)
