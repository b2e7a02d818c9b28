"""Jobs over voyage passengers (table ``passengers``): cleaning, encoding and a survival model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.functions.expressions import seeded_bucket
from quern.ml.evaluation import confusion_matrix
from quern.ml.features import as_array, one_hot, split_by_key, string_index
from quern.ml.models import fit_categorical_classifier
from quern.operators.missing import drop_missing_any, fill_by_type, fill_with_mean
from quern.operators.stats import table_profile
from quern.session import job_dir
from quern.sources.tables import read_table

MODEL_COLUMNS = ["survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]
SPLIT_SEED = 12345


def passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "passengers")


def passengers_complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers with no missing value (NULL or NaN) in the label and the seven model columns."""
    df = drop_missing_any(passengers(spark, base_dir), MODEL_COLUMNS)
    return df.select("passenger_id", F.col("survived").alias("label"), *MODEL_COLUMNS[1:])


PASSENGERS_COMPLETE_ROWS_SQL = """
SELECT passenger_id, survived AS label, pclass, sex, age, sibsp, parch, fare, embarked FROM passengers
WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
  AND NOT isnan(age) AND sibsp IS NOT NULL AND parch IS NOT NULL AND fare IS NOT NULL
  AND NOT isnan(fare) AND embarked IS NOT NULL
"""


def fill_age_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing ages replaced by the mean present age, with a flag for filled rows."""
    df = passengers(spark, base_dir).select("passenger_id", "age")
    return fill_with_mean(df, "age", flag="age_filled").select("passenger_id", "age", "age_filled")


FILL_AGE_MEAN_SQL = """
SELECT passenger_id,
  CASE WHEN age IS NULL OR isnan(age) THEN (SELECT avg(age) FROM passengers WHERE NOT isnan(age))
       ELSE age END AS age,
  age IS NULL OR isnan(age) AS age_filled
FROM passengers
"""


def string_index_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers for sex and port of embarkation by falling frequency (NULL gets the next number)."""
    df = passengers(spark, base_dir).select("passenger_id", "sex", "embarked")
    out, _ = string_index(df, ["sex", "embarked"], ["sex_index", "embarked_index"])
    return out.select("passenger_id", "sex_index", "embarked_index")


def _index_sql(c: str) -> str:
    return (f"(SELECT {c} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS DOUBLE) AS i "
            f"FROM passengers WHERE {c} IS NOT NULL GROUP BY {c})")


STRING_INDEX_PASSENGERS_SQL = f"""
SELECT p.passenger_id,
  coalesce(s.i, (SELECT count(DISTINCT sex) FROM passengers)::DOUBLE) AS sex_index,
  coalesce(e.i, (SELECT count(DISTINCT embarked) FROM passengers)::DOUBLE) AS embarked_index
FROM passengers p LEFT JOIN {_index_sql('sex')} s ON p.sex = s.v
LEFT JOIN {_index_sql('embarked')} e ON p.embarked = e.v
"""


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Port of embarkation as an indicator array that drops the last category."""
    df = passengers(spark, base_dir).select("passenger_id", "embarked").filter(F.col("embarked").isNotNull())
    indexed, _ = string_index(df, ["embarked"], ["embarked_index"], handle_invalid="error")
    encoded, _ = one_hot(indexed, ["embarked_index"], ["embarked_vec"], drop_last=True)
    return encoded.select("passenger_id", as_array("embarked_vec").alias("embarked_vec"))


ONE_HOT_ENCODE_SQL = """
WITH idx AS (SELECT embarked AS v, row_number() OVER (ORDER BY count(*) DESC, embarked) - 1 AS i
             FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked),
k AS (SELECT count(*) AS k FROM idx)
SELECT p.passenger_id,
  list_transform(range((SELECT k FROM k) - 1), lambda j: CASE WHEN j = idx.i THEN 1.0 ELSE 0.0 END)::DOUBLE[]
    AS embarked_vec
FROM passengers p JOIN idx ON p.embarked = idx.v
"""


def train_test_split(spark: SparkSession, base_dir: str, seed: int = SPLIT_SEED,
                     train_share: float = 0.7) -> DataFrame:
    """Reproducible 70/30 split by a seeded hash of passenger_id."""
    df = passengers(spark, base_dir).select("passenger_id")
    bucket = seeded_bucket(seed, "passenger_id")
    limit = int(round(train_share * 10000))
    return df.select("passenger_id", bucket.alias("bucket")).withColumn(
        "part", F.when(F.col("bucket") < limit, F.lit("train")).otherwise(F.lit("test")))


TRAIN_TEST_SPLIT_SQL = """
SELECT passenger_id, b AS bucket, CASE WHEN b < 7000 THEN 'train' ELSE 'test' END AS part
FROM (SELECT passenger_id,
        CAST(CAST(('0x' || substr(md5('12345:' || passenger_id::VARCHAR), 1, 8)) AS UBIGINT) % 10000
             AS INTEGER) AS b FROM passengers)
"""


def survival_rate_by_class_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers, survivors, survival rate and mean age by travel class and sex."""
    df = passengers(spark, base_dir)
    g = df.groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("survived") == 1).alias("n_survived"),
        F.avg(F.when(~F.isnan("age"), F.col("age"))).alias("mean_age"))
    return g.select("pclass", "sex", "n", "n_survived",
                    (F.col("n_survived") / F.col("n")).alias("survival_rate"), "mean_age")


SURVIVAL_RATE_BY_CLASS_SEX_SQL = """
SELECT pclass, sex, count(*) AS n, count(*) FILTER (WHERE survived = 1) AS n_survived,
       count(*) FILTER (WHERE survived = 1) / count(*) AS survival_rate,
       avg(age) FILTER (WHERE NOT isnan(age)) AS mean_age
FROM passengers GROUP BY pclass, sex
"""


def profile_table(spark: SparkSession, base_dir: str, table: str = "passengers") -> DataFrame:
    """Schema profile of a table: position, SQL type, row count and non-null count per column."""
    return table_profile(read_table(spark, base_dir, table))


def survival_classifier(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        seed: int = SPLIT_SEED, train_share: float = 0.7) -> DataFrame:
    """Logistic survival model on complete passengers; held-out confusion matrix and accuracy.

    Category numbering and encoding are fitted on the training part only.
    Test predictions are written keyed by passenger_id.
    """
    root = job_dir(spark, "survival_classifier", base_dir, out_dir)
    rows = passengers_complete_rows(spark, base_dir)
    train, test = split_by_key(rows, "passenger_id", seed, train_share)
    model = fit_categorical_classifier(train, ["pclass", "sex", "embarked"], ["age", "sibsp", "parch", "fare"])
    pred = model.transform(test).select("passenger_id", F.col("label").cast("int").alias("actual"),
                                        F.col("prediction").cast("int").alias("predicted"))
    pred.write.mode("overwrite").parquet(f"{root}/test_predictions")
    return confusion_matrix(spark.read.parquet(f"{root}/test_predictions"))


def fill_passengers_by_type(spark: SparkSession, base_dir: str, number: float = 100, text: str = "Missing") -> DataFrame:
    """Every missing number replaced by one default and every missing text by another."""
    return fill_by_type(fill_by_type(passengers(spark, base_dir), number), text)


FILL_PASSENGERS_BY_TYPE_SQL = """
SELECT coalesce(passenger_id, 100) AS passenger_id, coalesce(survived, 100) AS survived, coalesce(pclass, 100) AS pclass,
  coalesce(name, 'Missing') AS name, coalesce(sex, 'Missing') AS sex,
  CASE WHEN age IS NULL OR isnan(age) THEN 100 ELSE age END AS age, coalesce(sibsp, 100) AS sibsp,
  coalesce(parch, 100) AS parch, coalesce(ticket, 'Missing') AS ticket,
  CASE WHEN fare IS NULL OR isnan(fare) THEN 100 ELSE fare END AS fare,
  coalesce(cabin, 'Missing') AS cabin, coalesce(embarked, 'Missing') AS embarked
FROM passengers
"""
