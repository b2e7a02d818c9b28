"""Jobs over what users did on a site (table ``events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.operators.running import deal_by_time, running
from quern.session import cut_lineage, job_dir
from quern.sources.json_text import split_json_objects, typed_value
from quern.sources.tables import read_table


def purchase_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit each purchase to the last click that its user made before it, or at the same moment.

    Purchases equal in event, user and time are one.  Purchases without a click, a user or a
    time have none.  Of clicks at the same moment, that with the larger event_id counts.
    """
    events = read_table(spark, base_dir, "events").select("event_id", "user_id", "ts", "event_type")
    purchases = events.where("event_type = 'purchase'").distinct()
    clicks = events.where("event_type = 'click' and user_id is not null and ts is not null")
    placed = F.expr("user_id is not null and ts is not null")
    series = deal_by_time(purchases.where(placed).union(clicks), "user_id", "ts")
    click = F.when(F.col("event_type") == "click", F.struct("ts", "event_id"))
    found = running(series, "user_id", maxima={"click": click}).where("event_type = 'purchase'")
    return found.select(F.col("event_id").alias("purchase_id"), "user_id", F.col("ts").alias("purchased_at"),
                        F.col("click.event_id").alias("click_id"), F.col("click.ts").alias("clicked_at")).union(
        purchases.where(~placed).selectExpr("event_id", "user_id", "ts", "cast(null as bigint)", "cast(null as timestamp_ntz)"))


PURCHASE_ATTRIBUTION_SQL = """
WITH p AS (SELECT DISTINCT event_id, user_id, ts FROM events WHERE event_type = 'purchase'),
c AS (SELECT user_id, ts, max(event_id) AS event_id FROM events
      WHERE event_type = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT p.event_id AS purchase_id, p.user_id, p.ts AS purchased_at, c.event_id AS click_id, c.ts AS clicked_at
FROM p ASOF LEFT JOIN c ON p.user_id = c.user_id AND p.ts >= c.ts
"""


def user_sessions(spark: SparkSession, base_dir: str, gap: str = "12 hours") -> DataFrame:
    """Sessions of each user, and how far each got from view over click to purchase.

    A session ends when the user does nothing for ``gap``.  ``funnel_step`` is 3 for a view, a
    later click and a still later purchase, 2 for a view and a later click, 1 for a view, else 0.
    """
    events = read_table(spark, base_dir, "events").where("user_id is not null and ts is not null").select(
        "event_id", "user_id", "ts", "event_type")
    series = running(deal_by_time(events, "user_id", "ts"), "user_id", maxima={"before": F.col("ts")}, own=False)
    starts = F.when(F.col("before").isNull() | (F.col("ts") >= F.col("before") + F.expr(f"interval {gap}")), F.col("ts"))
    session = ["user_id", "session_start"]
    placed = running(series, "user_id", maxima={"session_start": starts}).select(*session, "event_id", "ts", "event_type")

    def when(kind: str):
        return F.when(F.col("event_type") == kind, F.col("ts"))

    found = placed.groupBy(*session).agg(
        F.max("ts").alias("session_end"), F.count_distinct("event_id").alias("n_events"), F.min(when("view")).alias("view"),
        F.max(when("click")).alias("click"), F.max(when("purchase")).alias("purchase"))
    # Only a click between the first view and the last purchase completes all three steps.
    bought = (placed.where("event_type = 'click'").join(found.where("view < purchase").select(*session, "view", "purchase"), session)
              .where("view < ts and ts < purchase").select(*session).distinct().withColumn("bought", F.lit(True)))
    return found.join(bought, session, "left").select(*session, "session_end", "n_events", F.expr(
        "case when bought then 3 when view < click then 2 when view is not null then 1 else 0 end").alias("funnel_step"))


USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
t AS (SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM (SELECT DISTINCT user_id, ts FROM e)),
s AS (SELECT user_id, ts, max(CASE WHEN before IS NULL OR ts >= before + INTERVAL 12 HOUR THEN ts END)
             OVER (PARTITION BY user_id ORDER BY ts) AS session_start FROM t),
p AS (SELECT * FROM e JOIN s USING (user_id, ts)),
g AS (SELECT user_id, session_start, max(ts) AS session_end, count(DISTINCT event_id) AS n_events,
             min(ts) FILTER (WHERE event_type = 'view') AS v FROM p GROUP BY ALL),
c AS (SELECT user_id, session_start, min(ts) AS c FROM p JOIN g USING (user_id, session_start)
      WHERE event_type = 'click' AND ts > v GROUP BY ALL),
b AS (SELECT DISTINCT user_id, session_start, 1 AS b FROM p JOIN c USING (user_id, session_start)
      WHERE event_type = 'purchase' AND ts > c)
SELECT user_id, session_start, session_end, n_events,
       CAST(CASE WHEN b = 1 THEN 3 WHEN c IS NOT NULL THEN 2 WHEN v IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS funnel_step
FROM g LEFT JOIN c USING (user_id, session_start) LEFT JOIN b USING (user_id, session_start)
"""


def type_event_props(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fields and JSON types of the events' properties, and how many events have each.

    ``typed`` gets the events with a column for each field, and ``invalid`` the texts that are no
    JSON object or name a field twice; here they count in a row of type ``invalid``.  A field of
    one type becomes a column of that type, a field of mixed types its JSON text.
    """
    root = job_dir(spark, "type_event_props", base_dir, out_dir)
    split_json_objects(read_table(spark, base_dir, "events"), "event_id", "props").write.mode("overwrite").parquet(f"{root}/fields")
    found = spark.read.parquet(f"{root}/fields")
    found.where("fields is null").select("event_id", "text").write.mode("overwrite").parquet(f"{root}/invalid")

    whole = F.expr("field.json rlike '^-?[0-9]+$' and try_cast(field.json as bigint) is not null")
    report = cut_lineage(
        found.where("fields is not null").select(F.explode("fields").alias("field"))
        .groupBy(F.col("field.name").alias("field"), F.col("field.kind").alias("json_type"))
        .agg(F.count("*").alias("n_events"), F.bool_and(whole).alias("whole"))
        .union(found.where("fields is null").groupBy().agg(
            F.lit(None).cast("string"), F.lit("invalid"), F.count("*").alias("n"), F.lit(False)).where("n > 0")))
    kinds: dict[str, dict[str, bool]] = {}
    # One row per field and type: as many as the typed table has columns, up to their types.
    for row in report.where("field is not null").orderBy("field").collect():
        kinds.setdefault(row.field, {})[row.json_type] = row.whole
    values = F.map_from_entries(F.transform("fields", lambda f: F.struct(f["name"], f["json"])))
    # Parquet columns can be told apart by case only if Spark is told to, so names that differ in case get a number.
    seen, names = set(), {}
    for field in kinds:
        name = field or "_"
        while name.lower() in seen | {"event_id"}:
            name += f"_{len(seen)}"
        seen.add(name.lower())
        names[field] = name
    typed = found.where("fields is not null").select("event_id", values.alias("values")).select("event_id", *[
        typed_value(F.col("values")[field], set(of), of.get("number", False)).alias(names[field]) for field, of in kinds.items()])
    typed.write.mode("overwrite").parquet(f"{root}/typed")
    return report.select("field", "json_type", "n_events")
