"""Jobs over end-of-day quotes (table ``daily_prices``).

Most jobs read the quotes with exact repeated rows collapsed (the feed
re-sends some rows).  A ticker's *series* is its distinct rows ordered by
trade_date, then close, open, high, low, volume (ascending, NULLs last).
Each job has a DuckDB statement beside it stating the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quern.functions.expressions import bands, pearson, safe_ratio
from quern.operators.dedupe import distinct_rows, table_changes
from quern.operators.grouping import monthly_stats, yearly_stats
from quern.operators.ordering import positions_per_group, tail_per_group, top_n_per_group
from quern.operators.stats import (
    approx_quantiles, describe_series, describe_table, modes, percent_where,
)
from quern.sources.tables import DAILY_PRICES_SCHEMA, read_table
from quern.session import job_dir

SERIES_ORDER = ["trade_date", "close", "open", "high", "low", "volume"]
QUOTE_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume"]

# Performance bands of a closing price: below 300, 300 to below 650, 650 and up.
CLOSE_BAND_EDGES = [300.0, 650.0]
CLOSE_BAND_LABELS = ["OK", "Satisfactory", "Incredible!"]


def quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_prices")


def distinct_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_rows(quotes(spark, base_dir))


DISTINCT = "(SELECT DISTINCT * FROM daily_prices)"


# --- roll-ups by calendar period -------------------------------------------------

def yearly_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker and calendar year: quote count, highest high, mean and lowest close."""
    df = distinct_quotes(spark, base_dir)
    g = yearly_stats(df, ["ticker"], "trade_date", {"high": "max", "close": ["mean", "min"]},
                     size_name="n_rows")
    return g.select("ticker", "year", "n_rows", F.col("max_high"), F.col("mean_close"),
                    F.col("min_close"))


YEARLY_PRICE_STATS_SQL = f"""
SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS n_rows,
       max(high) AS max_high, avg(close) AS mean_close, min(close) AS min_close
FROM {DISTINCT} GROUP BY ticker, year(trade_date)
"""


def monthly_mean_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean close per ticker and month of the year, all years pooled."""
    df = distinct_quotes(spark, base_dir)
    return monthly_stats(df, ["ticker"], "trade_date", {"close": "mean"}) \
        .select("ticker", "month", "mean_close")


MONTHLY_MEAN_CLOSE_SQL = f"""
SELECT ticker, CAST(month(trade_date) AS INTEGER) AS month, avg(close) AS mean_close
FROM {DISTINCT} GROUP BY ticker, month(trade_date)
"""


def intraday_return_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compounded intraday return per ticker and year: product of close / open."""
    df = distinct_quotes(spark, base_dir)
    ok = df.filter(F.col("open").isNotNull() & F.col("close").isNotNull() & (F.col("open") > 0))
    return ok.groupBy("ticker", F.year("trade_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"), F.product(F.col("close") / F.col("open")).alias("growth"))


INTRADAY_RETURN_PRODUCT_SQL = f"""
SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS n_days,
       product(close / open) AS growth
FROM {DISTINCT} WHERE open IS NOT NULL AND close IS NOT NULL AND open > 0
GROUP BY ticker, year(trade_date)
"""


# --- derived columns and row filters ---------------------------------------------

def price_spread_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each quote's daily range (high - low) and high-to-volume ratio."""
    df = distinct_quotes(spark, base_dir)
    return df.select("ticker", "trade_date", (F.col("high") - F.col("low")).alias("spread"),
                     safe_ratio("high", "volume").alias("hv_ratio"))


PRICE_SPREAD_RATIO_SQL = f"""
SELECT ticker, trade_date, high - low AS spread, high / NULLIF(volume, 0) AS hv_ratio
FROM {DISTINCT}
"""

# The three quote filters, as SQL text and as column expressions.
ROW_FILTERS_SQL_TEXT = {
    "close_above_480": "close > 480",
    "both_below_480": "close < 480 AND high < 480",
    "high_is_484_40": "high = 484.40D",
}


def row_filter_columns() -> dict[str, Column]:
    return {
        "close_above_480": F.col("close") > 480,
        "both_below_480": (F.col("close") < 480) & (F.col("high") < 480),
        "high_is_484_40": F.col("high") == F.lit(484.40),
    }


def price_row_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (distinct quote, filter it passes), in a single scan.

    Each quote gets the array of filter names it passes, which is exploded;
    a NULL in a compared column fails that filter.
    """
    df = distinct_quotes(spark, base_dir)
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                      for name, cond in row_filter_columns().items()])
    tagged = df.withColumn("filter", F.explode(F.array_compact(names)))
    return tagged.select("filter", *QUOTE_COLUMNS)


PRICE_ROW_FILTERS_SQL = f"""
SELECT 'close_above_480' AS filter, * FROM {DISTINCT} WHERE close > 480
UNION ALL SELECT 'both_below_480', * FROM {DISTINCT} WHERE close < 480 AND high < 480
UNION ALL SELECT 'high_is_484_40', * FROM {DISTINCT} WHERE high = 484.40::DOUBLE
"""


def close_below_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each distinct quote closed below 480 (NULL close gives NULL); no row removed."""
    df = distinct_quotes(spark, base_dir)
    return df.select("ticker", "trade_date", (F.col("close") < 480).alias("below"))


CLOSE_BELOW_FLAG_SQL = f"SELECT ticker, trade_date, close < 480 AS below FROM {DISTINCT}"


def close_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Performance band of each closing price."""
    df = distinct_quotes(spark, base_dir)
    return df.select("ticker", "trade_date", "close",
                     bands("close", CLOSE_BAND_EDGES, CLOSE_BAND_LABELS).alias("band"))


CLOSE_BANDS_SQL = f"""
SELECT ticker, trade_date, close,
       CASE WHEN close IS NULL THEN NULL WHEN close < 300 THEN 'OK'
            WHEN close < 650 THEN 'Satisfactory' ELSE 'Incredible!' END AS band
FROM {DISTINCT}
"""


def close_plus_one(spark: SparkSession, base_dir: str,
                   fn: Callable[[Column], Column] = lambda x: x + 1) -> DataFrame:
    """Apply an element-wise function (default: add one) to every closing price."""
    df = distinct_quotes(spark, base_dir)
    return df.select("ticker", "trade_date", fn(F.col("close")).cast("double").alias("value"))


CLOSE_PLUS_ONE_SQL = f"SELECT ticker, trade_date, close + 1 AS value FROM {DISTINCT}"


# --- per-ticker summaries ----------------------------------------------------------

def ticker_price_summary(spark: SparkSession, base_dir: str, close_below: float = 600.0,
                         high_above: float = 500.0) -> DataFrame:
    """Mean close, volume range, days closing under a threshold, share of days with a high above another."""
    df = distinct_quotes(spark, base_dir)
    return df.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("close").alias("mean_close"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
        F.count_if(F.col("close") < close_below).alias("n_close_below"),
        percent_where(F.col("high") > high_above).alias("pct_high_above"))


TICKER_PRICE_SUMMARY_SQL = f"""
SELECT ticker, count(*) AS n_rows, avg(close) AS mean_close, min(volume) AS min_volume,
       max(volume) AS max_volume, count(*) FILTER (WHERE close < 600) AS n_close_below,
       100.0 * count(*) FILTER (WHERE high > 500) / count(*) AS pct_high_above
FROM {DISTINCT} GROUP BY ticker
"""


def price_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of high with volume and of high with low, per ticker."""
    df = distinct_quotes(spark, base_dir)
    return df.groupBy("ticker").agg(pearson("high", "volume").alias("corr_high_volume"),
                                    pearson("high", "low").alias("corr_high_low"))


PRICE_CORRELATIONS_SQL = f"""
SELECT ticker,
  CASE WHEN count(volume) >= 2 AND stddev_samp(high) FILTER (WHERE volume IS NOT NULL) > 0
            AND stddev_samp(volume) > 0 THEN corr(high, volume) END AS corr_high_volume,
  CASE WHEN count(low) >= 2 AND stddev_samp(high) > 0 AND stddev_samp(low) > 0
       THEN corr(high, low) END AS corr_high_low
FROM {DISTINCT} GROUP BY ticker
"""


def ticker_peak_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's quote with the highest high (earliest date, then largest close, on ties)."""
    df = quotes(spark, base_dir)  # repeated rows cannot change a maximum
    order = [F.col("high").desc(), F.col("trade_date").asc(), F.col("close").desc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in ("open", "low", "volume")]]
    top = top_n_per_group(df, ["ticker"], order, 1)
    return top.select("ticker", "trade_date", "high", "close")


TICKER_PEAK_DAY_SQL = f"""
SELECT ticker, trade_date, high, close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker
           ORDER BY high DESC, trade_date, close DESC NULLS LAST) AS rn FROM {DISTINCT})
WHERE rn = 1
"""


def arg_extreme_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """First date (lowest series position) of each ticker's highest and lowest close."""
    df = quotes(spark, base_dir).filter(F.col("close").isNotNull())  # repeated rows cannot change an extreme
    rest = [F.col(c).asc_nulls_last() for c in SERIES_ORDER if c != "close"]
    hi = top_n_per_group(df, ["ticker"], [F.col("close").desc(), *rest], 1) \
        .select("ticker", F.col("trade_date").alias("max_date"), F.col("close").alias("max_close"))
    lo = top_n_per_group(df, ["ticker"], [F.col("close").asc(), *rest], 1) \
        .select("ticker", F.col("trade_date").alias("min_date"), F.col("close").alias("min_close"))
    return hi.join(lo, "ticker").select("ticker", "max_date", "max_close", "min_date", "min_close")


ARG_EXTREME_CLOSE_SQL = f"""
WITH s AS (SELECT * FROM {DISTINCT} WHERE close IS NOT NULL),
hi AS (SELECT ticker, trade_date AS max_date, close AS max_close, row_number() OVER (
        PARTITION BY ticker ORDER BY close DESC, trade_date, open NULLS LAST, high NULLS LAST,
        low NULLS LAST, volume NULLS LAST) AS rn FROM s),
lo AS (SELECT ticker, trade_date AS min_date, close AS min_close, row_number() OVER (
        PARTITION BY ticker ORDER BY close, trade_date, open NULLS LAST, high NULLS LAST,
        low NULLS LAST, volume NULLS LAST) AS rn FROM s)
SELECT hi.ticker, max_date, max_close, min_date, min_close
FROM hi JOIN lo ON hi.ticker = lo.ticker AND hi.rn = 1 AND lo.rn = 1
"""


def describe_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present count, mean, sample deviation, min and max of every quote column (repeats included)."""
    return describe_table(quotes(spark, base_dir), QUOTE_COLUMNS)


def _describe_num(c: str) -> str:
    return (f"SELECT '{c}' AS column_name, count({c}) AS n_present, avg({c}) AS mean, "
            f"stddev_samp({c}) AS stddev, min({c})::DOUBLE AS min_num, max({c})::DOUBLE AS max_num, "
            f"NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM daily_prices")


DESCRIBE_PRICES_SQL = "\nUNION ALL ".join(
    ["SELECT 'ticker' AS column_name, count(ticker) AS n_present, NULL::DOUBLE AS mean, "
     "NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, "
     "min(ticker) AS min_text, max(ticker) AS max_text FROM daily_prices",
     "SELECT 'trade_date', count(trade_date), NULL, NULL, NULL, NULL, "
     "strftime(min(trade_date), '%Y-%m-%d'), strftime(max(trade_date), '%Y-%m-%d') FROM daily_prices"]
    + [_describe_num(c) for c in ("open", "high", "low", "close", "volume")])


def ticker_close_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, std, min, interpolated quartiles and max of each ticker's closes."""
    return describe_series(distinct_quotes(spark, base_dir), "close", ["ticker"])


TICKER_CLOSE_DESCRIBE_SQL = f"""
SELECT ticker, count(close) AS n, avg(close) AS mean, stddev_samp(close) AS stddev,
       min(close) AS min, quantile_cont(close, 0.25) AS q25, quantile_cont(close, 0.5) AS median,
       quantile_cont(close, 0.75) AS q75, max(close) AS max
FROM {DISTINCT} GROUP BY ticker
"""


def close_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All most frequent closing prices of each ticker, with their frequency."""
    return modes(distinct_quotes(spark, base_dir), "close", ["ticker"])


CLOSE_MODES_SQL = f"""
WITH c AS (SELECT ticker, close, count(*) AS n FROM {DISTINCT} WHERE close IS NOT NULL
           GROUP BY ticker, close)
SELECT ticker, close, n FROM c
WHERE n = (SELECT max(n) FROM c c2 WHERE c2.ticker = c.ticker)
"""


def approx_close_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each ticker's closes (rank error ~ n/accuracy)."""
    return approx_quantiles(distinct_quotes(spark, base_dir), "close", ["ticker"],
                            [0.01, 0.5, 0.99], ["q01", "q50", "q99"], accuracy=accuracy)


# --- positions in each ticker's series -----------------------------------------------

def close_by_position(spark: SparkSession, base_dir: str, positions=(0, 5),
                      slice_=(100, 110), last: int = 3) -> DataFrame:
    """Closing prices at chosen positions of each ticker's series."""
    df = distinct_quotes(spark, base_dir)
    got = positions_per_group(df, ["ticker"], SERIES_ORDER, positions=list(positions),
                              slices=[tuple(slice_)], last=last)
    return got.select("ticker", "pos", "trade_date", "close")


def _series_sql() -> str:
    return (f"SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date, close NULLS LAST, "
            f"open NULLS LAST, high NULLS LAST, low NULLS LAST, volume NULLS LAST) - 1 AS pos, "
            f"count(*) OVER (PARTITION BY ticker) AS n FROM {DISTINCT}")


CLOSE_BY_POSITION_SQL = f"""
SELECT ticker, pos, trade_date, close FROM ({_series_sql()})
WHERE pos IN (0, 5) OR (pos >= 100 AND pos < 110) OR pos >= n - 3
"""


def ticker_head_tail(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """First and last ``n`` quotes of each ticker's series."""
    df = distinct_quotes(spark, base_dir)
    head = top_n_per_group(df, ["ticker"], SERIES_ORDER, n, rank_col="_rn") \
        .withColumn("pos", (F.col("_rn") - 1).cast("long")).withColumn("side", F.lit("head"))
    tail = tail_per_group(df, ["ticker"], SERIES_ORDER, n).withColumn("side", F.lit("tail"))
    cols = ["side", "ticker", "pos", "trade_date", "close"]
    return head.select(*cols).unionByName(tail.select(*cols))


TICKER_HEAD_TAIL_SQL = f"""
SELECT 'head' AS side, ticker, pos, trade_date, close FROM ({_series_sql()}) WHERE pos < 5
UNION ALL
SELECT 'tail', ticker, pos, trade_date, close FROM ({_series_sql()}) WHERE pos >= n - 5
"""


# --- ingestion ---------------------------------------------------------------------

def ingest_daily_prices(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw quotes with a declared schema, quarantine bad rows, write a clean table by year.

    * invalid: close is NULL, high < low, or volume < 0 (reason given);
    * valid exact repeats collapse to one row;
    * a (ticker, trade_date) that still has several distinct valid rows is a
      conflict: all of its rows are quarantined and none is published;
    * the clean table is written partitioned by ``year``; a rerun overwrites.

    Returns the clean table as read back from storage.
    """
    root = job_dir(spark, "ingest_daily_prices", base_dir, out_dir)
    raw = read_table(spark, base_dir, "daily_prices", schema=DAILY_PRICES_SCHEMA)
    reason = (F.when(F.col("close").isNull(), F.lit("close is null"))
              .when(F.col("high") < F.col("low"), F.lit("high below low"))
              .when(F.col("volume") < 0, F.lit("negative volume")))
    checked = raw.withColumn("reason", reason)
    invalid = distinct_rows(checked.filter(F.col("reason").isNotNull()))
    # One shuffle by (ticker, trade_date): the set of distinct versions of
    # each key is built map-side first, so repeated copies collapse early.
    values = ["open", "high", "low", "close", "volume"]
    versions = (checked.filter(F.col("reason").isNull())
                .groupBy("ticker", "trade_date")
                .agg(F.collect_set(F.struct(*values)).alias("_v")))
    clean = (versions.filter(F.size("_v") == 1)
             .select("ticker", "trade_date", *[F.col("_v")[0][c].alias(c) for c in values])
             .withColumn("year", F.year("trade_date").cast("int")))
    conflicts = (versions.filter(F.size("_v") > 1)
                 .select("ticker", "trade_date", F.explode("_v").alias("_r"))
                 .select("ticker", "trade_date", *[F.col("_r")[c].alias(c) for c in values])
                 .withColumn("reason", F.lit("conflicting versions of ticker and date")))
    quarantine = invalid.unionByName(conflicts)
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    clean.write.mode("overwrite").partitionBy("year").parquet(f"{root}/quotes")
    back = spark.read.schema(clean.schema).parquet(f"{root}/quotes")
    return back.select(*QUOTE_COLUMNS, F.col("year").cast("int").alias("year"))


INGEST_DAILY_PRICES_SQL = """
WITH v AS (SELECT DISTINCT * FROM daily_prices
           WHERE close IS NOT NULL AND high >= low AND (volume IS NULL OR volume >= 0)),
k AS (SELECT ticker, trade_date FROM v GROUP BY ALL HAVING count(*) = 1)
SELECT v.*, CAST(year(v.trade_date) AS INTEGER) AS year FROM v JOIN k USING (ticker, trade_date)
"""


def ticker_year_first_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last closing price of each ticker and year in series order, with their dates.

    Among distinct quotes with a close, the series order starts with
    (trade_date, close), so the first quote of a year is the smallest
    (trade_date, close) pair and the last one the largest: two struct
    aggregates, pre-combined on each executor.
    """
    df = distinct_quotes(spark, base_dir).filter(F.col("close").isNotNull())
    key = F.struct("trade_date", "close")
    g = df.groupBy("ticker", F.year("trade_date").cast("int").alias("year")).agg(
        F.min(key).alias("_first"), F.max(key).alias("_last"))
    return g.select("ticker", "year", F.col("_first.trade_date").alias("first_date"),
                    F.col("_first.close").alias("first_close"), F.col("_last.trade_date").alias("last_date"),
                    F.col("_last.close").alias("last_close"))


TICKER_YEAR_FIRST_LAST_SQL = f"""
WITH s AS (SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, trade_date, close,
             row_number() OVER (PARTITION BY ticker, year(trade_date) ORDER BY trade_date, close) AS a,
             row_number() OVER (PARTITION BY ticker, year(trade_date) ORDER BY trade_date DESC, close DESC) AS z
           FROM {DISTINCT} WHERE close IS NOT NULL)
SELECT f.ticker, f.year, f.trade_date AS first_date, f.close AS first_close, l.trade_date AS last_date,
       l.close AS last_close
FROM s f JOIN s l ON f.ticker = l.ticker AND f.year = l.year AND f.a = 1 AND l.z = 1
"""


# --- trends and rules ----------------------------------------------------------------

def ticker_moving_averages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily return, mean close and volatility over the last 20 clean quotes of each ticker."""
    root = job_dir(spark, "ticker_moving_averages", base_dir, out_dir)
    series = Window.partitionBy("ticker").orderBy("trade_date")
    last_20 = series.rowsBetween(-19, 0)
    returns = ingest_daily_prices(spark, base_dir, root).select(
        "ticker", "trade_date", "close",
        (F.try_divide("close", F.lag("close").over(series)) - 1).alias("daily_return"))
    return returns.select(
        "*", F.when(F.count("close").over(last_20) == 20, F.avg("close").over(last_20)).alias("mean_close_20"),
        F.when(F.count("daily_return").over(last_20) == 20, F.stddev_samp("daily_return").over(last_20))
        .alias("volatility_20"))


TICKER_MOVING_AVERAGES_SQL = f"""
WITH r AS (SELECT ticker, trade_date, close,
             close / NULLIF(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 AS daily_return
           FROM ({INGEST_DAILY_PRICES_SQL}))
SELECT *, CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w END AS mean_close_20,
       CASE WHEN count(daily_return) OVER w = 20 THEN stddev_samp(daily_return) OVER w END AS volatility_20
FROM r WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

# Rules that a quote should meet, as SQL text.
QUOTE_RULES = [("range", "high >= low"), ("volume", "Volume >= 0"), ("close", "Low <= Close AND Close <= High")]


def check_quote_rules(spark: SparkSession, base_dir: str, rules: Sequence[tuple[str, str]] = QUOTE_RULES,
                      out_dir: str | None = None) -> DataFrame:
    """For each rule the number of quotes that meet it, break it, or leave it open (by a missing value).

    Quotes that break a rule are written to ``offenders``, each with the rule's name.
    """
    root = job_dir(spark, "check_quote_rules", base_dir, out_dir)
    df = quotes(spark, base_dir)
    broken = F.array_compact(F.array(*[F.when(~F.expr(text), F.lit(name)) for name, text in rules]))
    df.withColumn("rule", F.explode(broken)).write.mode("overwrite").parquet(f"{root}/offenders")
    counts = df.agg(*[
        F.struct(F.lit(number).alias("rule_no"), F.lit(name).alias("rule"), F.count_if(F.expr(text)).alias("n_true"),
                 F.count_if(~F.expr(text)).alias("n_false"), F.count_if(F.expr(text).isNull()).alias("n_unknown"))
        .alias(f"r{number}") for number, (name, text) in enumerate(rules, 1)])
    return counts.select(F.inline(F.array(*counts.columns)))


CHECK_QUOTE_RULES_SQL = "\nUNION ALL ".join(f"""
SELECT {number} AS rule_no, '{name}' AS rule, count(*) FILTER (WHERE {text}) AS n_true,
       count(*) FILTER (WHERE NOT ({text})) AS n_false, count(*) FILTER (WHERE ({text}) IS NULL) AS n_unknown
FROM daily_prices""" for number, (name, text) in enumerate(QUOTE_RULES, 1))


def quote_table_changes(spark: SparkSession, base_dir: str, before: DataFrame | None = None, after: DataFrame | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Rows that were added to or removed from a quote table, counting repeats.

    Unless two versions are given, the stored quotes are compared with the clean table made from them.
    """
    before = quotes(spark, base_dir) if before is None else before
    after = ingest_daily_prices(spark, base_dir, out_dir) if after is None else after
    return table_changes(before.select(*QUOTE_COLUMNS), after.select(*QUOTE_COLUMNS))


QUOTE_TABLE_CHANGES_SQL = f"""
WITH b AS (SELECT *, count(*) AS n_before FROM daily_prices GROUP BY ALL),
a AS (SELECT * EXCLUDE (year), 1 AS n_after FROM ({INGEST_DAILY_PRICES_SQL}))
SELECT b.*, coalesce(n_after, 0) AS n_after
FROM b LEFT JOIN a ON b.ticker = a.ticker AND b.trade_date = a.trade_date AND b.close = a.close AND b.high = a.high AND b.low = a.low
     AND b.open IS NOT DISTINCT FROM a.open AND b.volume IS NOT DISTINCT FROM a.volume
WHERE n_before != coalesce(n_after, 0)
"""
