"""Jobs over sales by representative and company (table ``rep_sales``).

Sales are re-delivered now and then; rows with an equal ``sale_id`` are
copies, so most jobs keep one row per sale.  Company names are grouped by
a key that ignores case and surrounding white space, and a NaN amount is a
missing amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.functions.expressions import nan_to_null, normalized_key
from quern.operators.dedupe import first_per_key
from quern.operators.missing import fill_missing, keep_min_present, present_counts
from quern.operators.ordering import rank_rows
from quern.operators.relational import append_rows
from quern.sources.tables import read_table

SALES_COLUMNS = ["sale_id", "company", "person", "amount", "sold_on"]


def sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rep_sales")


def unique_sales(spark: SparkSession, base_dir: str, company: str | None = None) -> DataFrame:
    """One row per sale_id, NaN amounts as NULL; of all companies or one."""
    found = sales(spark, base_dir)
    if company is not None:
        found = found.where(normalized_key("company") == normalized_key(F.lit(company)))
    df = first_per_key(found, ["sale_id"])
    return df.withColumn("amount", nan_to_null("amount"))


UNIQUE_SALES = """(SELECT sale_id, company, person,
    CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, sold_on
  FROM (SELECT DISTINCT ON (sale_id) * FROM rep_sales))"""


def company_sales_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company: sale count and the sum, mean, extremes, spread and distinct values of amounts."""
    df = unique_sales(spark, base_dir).withColumn("company_key", normalized_key("company"))
    a = F.col("amount")
    return df.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count(a).alias("n_amounts"),
        F.sum(a).alias("sum_amount"),
        F.avg(a).alias("mean_amount"),
        F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"),
        F.var_samp(a).alias("var_amount"),
        F.stddev_samp(a).alias("stddev_amount"),
        F.count_distinct(a).alias("n_distinct_amounts"),
        F.sum_distinct(a).alias("sum_distinct_amounts"),
        F.sort_array(F.collect_set(a)).alias("amounts"))


COMPANY_SALES_STATS_SQL = f"""
SELECT lower(trim(company)) AS company_key, count(*) AS n_sales, count(amount) AS n_amounts,
       sum(amount) AS sum_amount, avg(amount) AS mean_amount, min(amount) AS min_amount,
       max(amount) AS max_amount, var_samp(amount) AS var_amount, stddev_samp(amount) AS stddev_amount,
       count(DISTINCT amount) AS n_distinct_amounts, sum(DISTINCT amount) AS sum_distinct_amounts,
       list_sort(list(DISTINCT amount) FILTER (WHERE amount IS NOT NULL)) AS amounts
FROM {UNIQUE_SALES} GROUP BY lower(trim(company))
"""


def company_single_sum(spark: SparkSession, base_dir: str,
                       company: str = "Brightwater Looms") -> DataFrame:
    """Total sale amount of one company (case and surrounding spaces ignored)."""
    mine = unique_sales(spark, base_dir, company)
    return mine.agg(normalized_key(F.lit(company)).alias("company_key"), F.count(F.lit(1)).alias("n_sales"),
                    F.sum("amount").alias("sum_amount"))


COMPANY_SINGLE_SUM_SQL = f"""
SELECT 'brightwater looms' AS company_key, count(*) AS n_sales, sum(amount) AS sum_amount
FROM {UNIQUE_SALES} WHERE lower(trim(company)) = 'brightwater looms'
"""


def sales_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sales by amount, largest first (missing amounts last, ties by sale_id), with a rank."""
    df = unique_sales(spark, base_dir).select("sale_id", "company", "person", "amount")
    ranked = rank_rows(df, [F.col("amount").desc_nulls_last(), F.col("sale_id").asc()])
    return ranked.select("sale_id", "company", "person", "amount", "rank")


SALES_RANKED_SQL = f"""
SELECT sale_id, company, person, amount,
       row_number() OVER (ORDER BY amount DESC NULLS LAST, sale_id) AS rank
FROM {UNIQUE_SALES}
"""


def count_present_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and present (non-NULL, non-NaN) values per column, repeats included."""
    return present_counts(sales(spark, base_dir), SALES_COLUMNS)


COUNT_PRESENT_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, "
    + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}))" if c == "amount" else f"count({c})")
    + " AS n_present FROM rep_sales" for c in SALES_COLUMNS)


def sales_min_present(spark: SparkSession, base_dir: str, threshold: int = 4) -> DataFrame:
    """Sales rows with at least ``threshold`` present values among the five columns."""
    return keep_min_present(sales(spark, base_dir), threshold, SALES_COLUMNS)


SALES_MIN_PRESENT_SQL = """
SELECT * FROM rep_sales
WHERE (sale_id IS NOT NULL)::INT + (company IS NOT NULL)::INT + (person IS NOT NULL)::INT
    + (amount IS NOT NULL AND NOT isnan(amount))::INT + (sold_on IS NOT NULL)::INT >= 4
"""


def fill_sales_defaults(spark: SparkSession, base_dir: str, amount_default: float = 0.0,
                        person_default: str = "unknown") -> DataFrame:
    """Missing amounts become a number, missing persons a text; nothing else changes."""
    return fill_missing(sales(spark, base_dir), {"amount": amount_default, "person": person_default})


FILL_SALES_DEFAULTS_SQL = """
SELECT sale_id, company, coalesce(person, 'unknown') AS person,
       CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount, sold_on
FROM rep_sales
"""


def sales_totals_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per representative, with a subtotal for each company and a grand total.

    Subtotals add up the rows of the level below, so the sales are grouped only once.
    """
    persons = unique_sales(spark, base_dir).groupBy(normalized_key("company").alias("company_key"), "person").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("amount").alias("sum_amount"))
    added = [F.coalesce(F.sum("n_sales"), F.lit(0)).alias("n_sales"), F.sum("sum_amount").alias("sum_amount")]
    levels = [("person", persons), ("company", persons.groupBy("company_key").agg(*added)), ("total", persons.agg(*added))]
    return append_rows(*[rows.withColumn("level", F.lit(level)) for level, rows in levels]).select(
        "level", "company_key", "person", "n_sales", "sum_amount")


SALES_TOTALS_REPORT_SQL = f"""
WITH s AS (SELECT lower(trim(company)) AS company_key, person, amount FROM {UNIQUE_SALES})
SELECT 'person' AS level, company_key, person, count(*) AS n_sales, sum(amount) AS sum_amount FROM s GROUP BY 2, 3
UNION ALL SELECT 'company', company_key, NULL, count(*), sum(amount) FROM s GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, count(*), sum(amount) FROM s
"""
