"""Jobs over large companies and their results (table ``firms``).

Listing order is ``firm_id`` ascending.  Sectors are grouped by a key that
ignores case and surrounding white space (some sectors carry a stray space
or lower case); industries, locations and company names compare as stored.
As a labelled series the firms are ``label = company``, ``value = revenue``,
``pos`` = 0-based listing position over all firms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.functions.expressions import normalized_key
from quern.operators.grouping import first_last_present, group_agg_all, group_min_max
from quern.operators.ordering import dense_positions, top_n_per_group
from quern.operators.series import contains, labelled_series, lookup_labels, slice_labels, take_positions
from quern.operators.stats import is_unique, value_counts
from quern.sources.tables import read_table

FIRM_COLUMNS = ["firm_id", "company", "sector", "industry", "location", "revenue", "profits", "employees"]
MISSING_NAME = "No Such Firm"


def firms(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "firms")


def keyed_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    return firms(spark, base_dir).withColumn("sector_key", normalized_key("sector"))


SECTOR_KEY = "lower(trim(sector))"


# --- group selections -----------------------------------------------------------

def firms_in_sector(spark: SparkSession, base_dir: str, sector: str = "Energy") -> DataFrame:
    """All firms of one sector group, columns as stored; a filter, so no shuffle."""
    return firms(spark, base_dir).filter(normalized_key("sector") == normalized_key(F.lit(sector)))


FIRMS_IN_SECTOR_SQL = f"SELECT * FROM firms WHERE {SECTOR_KEY} = 'energy'"


def sector_top_firm(spark: SparkSession, base_dir: str) -> DataFrame:
    """The firm with the highest revenue in each sector (smallest firm_id on ties)."""
    df = keyed_firms(spark, base_dir)
    top = top_n_per_group(df, ["sector_key"], [F.col("revenue").desc(), F.col("firm_id").asc()], 1)
    return top.select("sector_key", "firm_id", "company", "industry", "location", "revenue",
                      "profits", "employees")


SECTOR_TOP_FIRM_SQL = f"""
SELECT sector_key, firm_id, company, industry, location, revenue, profits, employees FROM (
  SELECT *, {SECTOR_KEY} AS sector_key, row_number() OVER (
    PARTITION BY {SECTOR_KEY} ORDER BY revenue DESC, firm_id) AS rn FROM firms) WHERE rn = 1
"""


def location_top_firm(spark: SparkSession, base_dir: str) -> DataFrame:
    """The firm with the highest revenue in each location (smallest firm_id on ties)."""
    df = firms(spark, base_dir)
    top = top_n_per_group(df, ["location"], [F.col("revenue").desc(), F.col("firm_id").asc()], 1)
    return top.select("location", "firm_id", "company", "sector", "industry", "revenue",
                      "profits", "employees")


LOCATION_TOP_FIRM_SQL = """
SELECT location, firm_id, company, sector, industry, revenue, profits, employees FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY revenue DESC, firm_id) AS rn
  FROM firms) WHERE rn = 1
"""


def industry_head_rows(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` firms of each sector and industry in listing order."""
    df = keyed_firms(spark, base_dir)
    head = top_n_per_group(df, ["sector_key", "industry"], ["firm_id"], n, rank_col="rank")
    return head.select("sector_key", "industry", "rank", "firm_id", "company", "revenue")


INDUSTRY_HEAD_ROWS_SQL = f"""
SELECT sector_key, industry, CAST(rank AS INTEGER) AS rank, firm_id, company, revenue FROM (
  SELECT *, {SECTOR_KEY} AS sector_key, row_number() OVER (
    PARTITION BY {SECTOR_KEY}, industry ORDER BY firm_id) AS rank FROM firms) WHERE rank <= 3
"""


def sector_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which firms belong to each sector group, with their 1-based place in it."""
    df = keyed_firms(spark, base_dir).select("sector_key", "firm_id")
    placed = dense_positions(df, ["firm_id"], within=["sector_key"], pos_col="_p")
    return placed.select("sector_key", "firm_id", (F.col("_p") + 1).alias("member_no"))


SECTOR_MEMBERS_SQL = f"""
SELECT {SECTOR_KEY} AS sector_key, firm_id,
       row_number() OVER (PARTITION BY {SECTOR_KEY} ORDER BY firm_id) AS member_no FROM firms
"""


# --- group aggregates -----------------------------------------------------------

def sector_industry_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and aggregates per sector and industry, only for combinations that occur."""
    df = keyed_firms(spark, base_dir)
    return df.groupBy("sector_key", "industry").agg(
        F.count(F.lit(1)).alias("n_firms"), F.sum("revenue").alias("sum_revenue"),
        F.avg("revenue").alias("mean_revenue"), F.sum("profits").alias("sum_profits"),
        F.max("profits").alias("max_profits"), F.avg("employees").alias("mean_employees"))


SECTOR_INDUSTRY_SUMMARY_SQL = f"""
SELECT {SECTOR_KEY} AS sector_key, industry, count(*) AS n_firms, sum(revenue) AS sum_revenue,
       avg(revenue) AS mean_revenue, sum(profits) AS sum_profits, max(profits) AS max_profits,
       avg(employees) AS mean_employees
FROM firms GROUP BY {SECTOR_KEY}, industry
"""


def sector_first_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last non-null company, profits and employees of each sector, in listing order."""
    df = keyed_firms(spark, base_dir)
    return first_last_present(df, ["sector_key"], "firm_id", ["company", "profits", "employees"])


SECTOR_FIRST_LAST_SQL = f"""
SELECT {SECTOR_KEY} AS sector_key,
  arg_min(company, firm_id) FILTER (WHERE company IS NOT NULL) AS first_company,
  arg_min(profits, firm_id) FILTER (WHERE profits IS NOT NULL) AS first_profits,
  arg_min(employees, firm_id) FILTER (WHERE employees IS NOT NULL) AS first_employees,
  arg_max(company, firm_id) FILTER (WHERE company IS NOT NULL) AS last_company,
  arg_max(profits, firm_id) FILTER (WHERE profits IS NOT NULL) AS last_profits,
  arg_max(employees, firm_id) FILTER (WHERE employees IS NOT NULL) AS last_employees
FROM firms GROUP BY {SECTOR_KEY}
"""


def sector_min_max_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum and maximum of every column, text included, within each sector."""
    df = keyed_firms(spark, base_dir)
    return group_min_max(df, ["sector_key"], ["company", "industry", "location", "revenue",
                                              "profits", "employees"])


SECTOR_MIN_MAX_ALL_SQL = f"""
SELECT {SECTOR_KEY} AS sector_key, min(company) AS min_company, max(company) AS max_company,
  min(industry) AS min_industry, max(industry) AS max_industry, min(location) AS min_location,
  max(location) AS max_location, min(revenue) AS min_revenue, max(revenue) AS max_revenue,
  min(profits) AS min_profits, max(profits) AS max_profits, min(employees) AS min_employees,
  max(employees) AS max_employees
FROM firms GROUP BY {SECTOR_KEY}
"""


def sector_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firms per sector, most frequent first; the row count is the number of groups."""
    df = keyed_firms(spark, base_dir)
    return value_counts(df, "sector_key", count_col="n_firms")


SECTOR_VALUE_COUNTS_SQL = f"""
SELECT sector_key, n_firms, CAST(row_number() OVER (ORDER BY n_firms DESC, sector_key) AS INTEGER) AS rank
FROM (SELECT {SECTOR_KEY} AS sector_key, count(*) AS n_firms FROM firms GROUP BY ALL)
"""


def company_name_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every firm has a different company name (two missing names count as a repeat)."""
    return is_unique(firms(spark, base_dir), "company")


COMPANY_NAME_UNIQUE_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT company) AS n_distinct,
       count(*) FILTER (WHERE company IS NULL) AS n_missing,
       count(DISTINCT company) = count(*) - count(*) FILTER (WHERE company IS NULL)
         AND count(*) FILTER (WHERE company IS NULL) <= 1 AS is_unique
FROM firms
"""


# --- the firms as a labelled series -----------------------------------------------

def firm_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(pos, label = company, value = revenue, firm_id)`` in listing order."""
    return labelled_series(firms(spark, base_dir), "company", "revenue", ["firm_id"])


def _edge_names(df: DataFrame) -> tuple[Column, Column]:
    """Company of the smallest and of the largest firm_id, as scalar subqueries."""
    ends = df.agg(F.min_by("company", "firm_id").alias("first"), F.max_by("company", "firm_id").alias("last"))
    return ends.select("first").scalar(), ends.select("last").scalar()


def firm_label_lookup(spark: SparkSession, base_dir: str, names: Sequence[str] | None = None,
                      default: float | None = None) -> DataFrame:
    """Every firm matching each requested company name, or a default row for a missing name.

    Without ``names`` the request list is the first listed company, a name
    that does not exist, and the last listed company.
    """
    df = firms(spark, base_dir)
    if names is None:
        first, last = _edge_names(df)
        requests = spark.range(1).select(F.explode(F.array(
            F.struct(F.lit(1).alias("request_no"), first.alias("label")),
            F.struct(F.lit(2).alias("request_no"), F.lit(MISSING_NAME).alias("label")),
            F.struct(F.lit(3).alias("request_no"), last.alias("label")))).alias("r")).select("r.*")
    else:
        requests = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)],
                                         "request_no int, label string")
    series = firm_series(spark, base_dir)
    got = lookup_labels(series, requests, default=default, keep=["firm_id"])
    return got.select(F.col("request_no").cast("int"), F.col("label").alias("company"), "found",
                      "firm_id", "pos", F.col("value").alias("revenue"))


FIRM_LABEL_LOOKUP_SQL = """
WITH s AS (SELECT *, row_number() OVER (ORDER BY firm_id) - 1 AS pos FROM firms),
r AS (SELECT 1 AS request_no, (SELECT arg_min(company, firm_id) FROM firms) AS company
      UNION ALL SELECT 2, 'No Such Firm'
      UNION ALL SELECT 3, (SELECT arg_max(company, firm_id) FROM firms))
SELECT CAST(r.request_no AS INTEGER) AS request_no, r.company, s.firm_id IS NOT NULL AS found,
       s.firm_id, s.pos, s.revenue
FROM r LEFT JOIN s ON s.company = r.company
"""


def firm_label_slice(spark: SparkSession, base_dir: str, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    """Firms from the first listing of ``start`` to the last listing of ``end``, both included.

    Defaults: the companies at positions 10 and 30 (or the last position if
    there are fewer firms).
    """
    series = firm_series(spark, base_dir)
    if start is None or end is None:
        # the label at position 10 (30), or the last label when the series is shorter
        last = F.max_by("label", "pos")
        names = series.agg(F.struct(
            F.coalesce(F.max(F.when(F.col("pos") == 10, F.col("label"))), last).alias("s"),
            F.coalesce(F.max(F.when(F.col("pos") == 30, F.col("label"))), last).alias("e"))).scalar()
        start_c = names["s"] if start is None else F.lit(start)
        end_c = names["e"] if end is None else F.lit(end)
    else:
        start_c, end_c = F.lit(start), F.lit(end)
    got = slice_labels(series, start_c, end_c)
    return got.select("pos", "firm_id", F.col("label").alias("company"), F.col("value").alias("revenue"))


FIRM_LABEL_SLICE_SQL = """
WITH s AS (SELECT *, row_number() OVER (ORDER BY firm_id) - 1 AS pos FROM firms),
n AS (SELECT count(*) AS n FROM s),
names AS (SELECT (SELECT company FROM s WHERE pos = least(10, (SELECT n FROM n) - 1)) AS a,
                 (SELECT company FROM s WHERE pos = least(30, (SELECT n FROM n) - 1)) AS b),
b AS (SELECT (SELECT min(pos) FROM s WHERE company = (SELECT a FROM names)) AS lo,
             (SELECT max(pos) FROM s WHERE company = (SELECT b FROM names)) AS hi)
SELECT pos, firm_id, company, revenue FROM s, b WHERE pos BETWEEN lo AND hi
"""


def label_membership(spark: SparkSession, base_dir: str, labels: Sequence[str] | None = None,
                     values: Sequence[float] | None = None) -> DataFrame:
    """Whether given names occur among the company labels and given numbers among revenues.

    Labels are never matched against values.  Default probes: the first
    listed company and a missing name; the first listed revenue and -1.0.
    """
    df = firms(spark, base_dir)
    if labels is None:
        first = df.agg(F.min_by("company", "firm_id")).scalar()
        label_probes = spark.range(1).select(F.explode(F.array(
            F.struct(F.lit(1).alias("request_no"), first.alias("probe")),
            F.struct(F.lit(2).alias("request_no"), F.lit(MISSING_NAME).alias("probe")))).alias("r")) \
            .select("r.*")
    else:
        label_probes = spark.createDataFrame([(i + 1, v) for i, v in enumerate(labels)],
                                             "request_no int, probe string")
    if values is None:
        first_rev = df.agg(F.min_by("revenue", "firm_id")).scalar()
        value_probes = spark.range(1).select(F.explode(F.array(
            F.struct(F.lit(1).alias("request_no"), first_rev.cast("double").alias("probe")),
            F.struct(F.lit(2).alias("request_no"), F.lit(-1.0).alias("probe")))).alias("r")) \
            .select("r.*")
    else:
        value_probes = spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(values)],
                                             "request_no int, probe double")
    by_label = contains(df, "company", label_probes, "label") \
        .select("kind", "probe_no", F.col("probe").alias("label"), F.lit(None).cast("double").alias("value"),
                "present")
    by_value = contains(df, "revenue", value_probes, "value") \
        .select("kind", "probe_no", F.lit(None).cast("string").alias("label"), F.col("probe").alias("value"),
                "present")
    return by_label.unionByName(by_value)


LABEL_MEMBERSHIP_SQL = """
WITH f AS (SELECT * FROM firms ORDER BY firm_id LIMIT 1)
SELECT 'label' AS kind, 1 AS probe_no, (SELECT company FROM f) AS label, NULL::DOUBLE AS value,
       EXISTS (SELECT 1 FROM firms WHERE company = (SELECT company FROM f)) AS present
UNION ALL SELECT 'label', 2, 'No Such Firm', NULL,
       EXISTS (SELECT 1 FROM firms WHERE company = 'No Such Firm')
UNION ALL SELECT 'value', 1, NULL, (SELECT revenue FROM f),
       EXISTS (SELECT 1 FROM firms WHERE revenue = (SELECT revenue FROM f))
UNION ALL SELECT 'value', 2, NULL, -1.0, EXISTS (SELECT 1 FROM firms WHERE revenue = -1.0)
"""


def firms_sorted_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firms ordered by company name (code point order, ties by firm_id), keeping the
    listing position as the label."""
    df = firms(spark, base_dir).select("firm_id", "company")
    listed = dense_positions(df, ["firm_id"], pos_col="old_pos")
    by_name = dense_positions(listed, ["company", "firm_id"], pos_col="new_pos")
    return by_name.select("firm_id", "company", "old_pos", "new_pos")


FIRMS_SORTED_BY_NAME_SQL = """
SELECT firm_id, company, row_number() OVER (ORDER BY firm_id) - 1 AS old_pos,
       row_number() OVER (ORDER BY company, firm_id) - 1 AS new_pos
FROM firms
"""


def sector_numeric_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of every numeric column per sector group (the key column itself excluded)."""
    df = keyed_firms(spark, base_dir).drop("sector")
    return group_agg_all(df, ["sector_key"], "sum", ["revenue", "profits", "employees"])


SECTOR_NUMERIC_SUMS_SQL = f"""
SELECT {SECTOR_KEY} AS sector_key, sum(revenue) AS sum_revenue, sum(profits) AS sum_profits,
       sum(employees) AS sum_employees
FROM firms GROUP BY {SECTOR_KEY}
"""


def firms_at_positions(spark: SparkSession, base_dir: str, positions: Sequence[int] = (5, 0, 3, 5, 10**9)
                       ) -> DataFrame:
    """Firms at requested listing positions, tagged with the request number (a repeated
    position appears twice, an absent one not at all)."""
    requests = spark.createDataFrame([(i + 1, int(p)) for i, p in enumerate(positions)],
                                     "request_no int, pos bigint")
    got = take_positions(firm_series(spark, base_dir), requests)
    return got.select("request_no", "pos", "firm_id", F.col("label").alias("company"),
                      F.col("value").alias("revenue"))


FIRMS_AT_POSITIONS_SQL = """
WITH s AS (SELECT *, row_number() OVER (ORDER BY firm_id) - 1 AS pos FROM firms),
r AS (SELECT * FROM (VALUES (1, 5), (2, 0), (3, 3), (4, 5), (5, 1000000000)) t(request_no, pos))
SELECT CAST(r.request_no AS INTEGER) AS request_no, CAST(r.pos AS BIGINT) AS pos, s.firm_id, s.company,
       s.revenue
FROM r JOIN s ON s.pos = r.pos
"""


def sector_largest_firms(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` firms with the highest revenue in each sector group, whole rows, with
    their rank (ties to the smaller firm_id)."""
    df = keyed_firms(spark, base_dir)
    top = top_n_per_group(df, ["sector_key"], [F.col("revenue").desc(), F.col("firm_id").asc()], n,
                          rank_col="rank")
    return top.select("sector_key", "rank", "firm_id", "company", "industry", "location", "revenue",
                      "profits", "employees")


SECTOR_LARGEST_FIRMS_SQL = f"""
SELECT sector_key, CAST(rank AS INTEGER) AS rank, firm_id, company, industry, location, revenue, profits,
       employees FROM (
  SELECT *, {SECTOR_KEY} AS sector_key, row_number() OVER (
    PARTITION BY {SECTOR_KEY} ORDER BY revenue DESC, firm_id) AS rank FROM firms) WHERE rank <= 3
"""
