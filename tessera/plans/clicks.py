"""Clickstream storage jobs: monthly partitioned export, compacted export, file layout report, and a
per-event-type summary from a kept copy.

The streaming jobs over the same events live in ``tessera.streaming.clicks``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera import workspace
from tessera.functions.dates import month_text
from tessera.operators.caching import kept
from tessera.sources import layout
from tessera.sources.schemas import CLICK_EVENTS
from tessera.sources.tables import read_table

CLICKS_BY_MONTH = StructType(CLICK_EVENTS.fields + [StructField("month", StringType(), True)])


def event_type_summary(events: DataFrame) -> DataFrame:
    """Per event type as stored: events, distinct users, mean session length (NULLs skipped)."""
    return events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.avg("session_duration_sec").alias("avg_session_sec"),
    )


def write_by_month(events: DataFrame, path: str) -> None:
    """Store events with one sub-folder per event month (``yyyy-MM``), replacing earlier output."""
    layout.write_partitioned(events.withColumn("month", month_text("event_date")), path, ["month"])


def daily_user_summaries(events: DataFrame, precision: int = 14) -> DataFrame:
    """(event_date, users): per day, a summary of its users of a fixed size that can be merged with others.

    ``precision`` 14 takes up to 16 KB a day; estimates from it are within 1% in two cases of three, and
    within 5% practically always.
    """
    return events.groupBy("event_date").agg(F.hll_sketch_agg("user_id", precision).alias("users"))


def active_users(daily: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """For each day of ``daily``, the estimated different users of the last ``spans`` calendar days.

    Reads the stored summaries only: one row for each day, whatever the number of events.
    """

    def last(days: int) -> Column:
        merged = F.hll_union_agg("users").over(Window.orderBy(F.unix_date("event_date")).rangeBetween(1 - days, 0))
        return F.hll_sketch_estimate(merged).cast("double").alias(f"users_{days}d")

    return daily.select("event_date", *map(last, spans))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_events")


def click_month_export(spark: SparkSession, tables_dir: str, month: str = "2024-01", out_dir: str | None = None) -> DataFrame:
    """Write events partitioned by month and read one month back, listing only its folder."""
    out_dir = out_dir or workspace.run_dir(spark, "clicks_by_month")
    write_by_month(_events(spark, tables_dir), out_dir)
    return layout.read_partition(spark, out_dir, "month", month, CLICKS_BY_MONTH)


def click_active_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a summary of each day's users; from these alone, estimate daily, weekly and monthly active users."""
    daily = daily_user_summaries(_events(spark, tables_dir))
    return active_users(workspace.write_and_reload(daily, out_dir or workspace.run_dir(spark, "daily_users")))


def click_compacted_export(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Write events as at most ``n`` data files and read them back."""
    out_dir = workspace.run_dir(spark, "clicks_compacted")
    layout.write_compacted(_events(spark, tables_dir), out_dir, n)
    return spark.read.schema(CLICK_EVENTS).parquet(out_dir)


def click_file_layout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data file of the monthly export with its month, rows and bytes."""
    out_dir = workspace.run_dir(spark, "clicks_by_month")
    write_by_month(_events(spark, tables_dir), out_dir)
    return layout.file_layout(spark, out_dir, "month", CLICKS_BY_MONTH)


def click_month_compaction(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Rewrite the monthly click export so every month holds at most ``n`` files; per month, the rows
    and files stored after the rewrite."""
    out_dir = workspace.run_dir(spark, "clicks_by_month")
    write_by_month(_events(spark, tables_dir), f"{out_dir}/export")
    exported = spark.read.schema(CLICKS_BY_MONTH).parquet(f"{out_dir}/export")
    layout.write_partitioned_compacted(exported, f"{out_dir}/compacted", ["month"], n)
    files = layout.file_layout(spark, f"{out_dir}/compacted", "month", CLICKS_BY_MONTH)
    return (
        files.groupBy("month")
        .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))
        .orderBy("month")
    )


def retention(events: DataFrame) -> DataFrame:
    """Per month of first activity and months since: users active again, and their share of the cohort."""
    active = events.select("user_id", F.trunc("event_date", "month").alias("_month")).distinct()
    first = active.groupBy("user_id").agg(F.min("_month").alias("_first"))
    later = F.months_between("_month", "_first").cast("int").alias("months_later")
    users = active.join(first, "user_id").groupBy("_first", later).agg(F.count(F.lit(1)).alias("users"))
    cohorts = users.filter(F.col("months_later") == 0).select("_first", F.col("users").alias("_all"))
    return users.join(cohorts, "_first").select(
        F.date_format("_first", "yyyy-MM").alias("cohort_month"), "months_later", "users",
        (F.col("users") / F.col("_all")).alias("retention"),
    )


def click_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first active in each month, how many are active again in each later month."""
    return retention(read_table(spark, tables_dir, "click_events"))


def purchase_funnel(events: DataFrame, days: int = 7) -> DataFrame:
    """Per day: users who view, those who then click within ``days`` days, and those who then purchase as well.

    Events of one day count as being in the right order. Events without a date and users without an id do not
    count. Events are reduced to a row for each user and day first, so a user's rows are as many as their days
    at most, and nothing is joined.
    """
    def day_of(kind: str) -> Column:
        return F.max(F.when(F.col("event_type") == kind, F.col("event_date"))).alias(kind)

    steps = events.where(F.col("event_type").isin("view", "click", "purchase") & F.col("event_date").isNotNull())
    daily = steps.groupBy("user_id", "event_date").agg(day_of("view"), day_of("click"), day_of("purchase"))
    from_here = Window.partitionBy("user_id").orderBy(F.desc("event_date")).rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.withColumn("bought", F.min("purchase").over(from_here))
    # The first click from a day on leaves the most time for a purchase.
    clicked = F.min(F.when(F.col("click").isNotNull(), F.struct("click", "bought"))).over(from_here)
    views = daily.withColumns({"clicked": clicked, "last": F.date_add("event_date", days)}).where("view is not null")

    def users(reached: Column, name: str) -> Column:
        return F.count(F.when(reached, F.col("user_id"))).alias(name)

    return views.groupBy("event_date").agg(
        users(F.lit(True), "viewers"),
        users(F.col("clicked.click") <= F.col("last"), "clickers"),
        users(F.col("clicked.bought") <= F.col("last"), "buyers"),
    )


def click_purchase_funnel(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Of the users who view on a day, how many go on to click and then to purchase within ``days`` days."""
    return purchase_funnel(_events(spark, tables_dir), days)


def click_event_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary per event type from a kept copy of the events (also used for a total count), stored,
    and the kept copy released."""
    out_dir = workspace.run_dir(spark, "click_summary")
    events = _events(spark, tables_dir).select("event_type", "user_id", "session_duration_sec")
    with kept(events) as copy:
        copy.count()
        event_type_summary(copy).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


MONTH_EXPORT_SQL = """
SELECT *, strftime(event_date, '%Y-%m') AS month FROM click_events WHERE strftime(event_date, '%Y-%m') = '2024-01'
"""

COMPACTED_EXPORT_SQL = "SELECT * FROM click_events"

EVENT_TYPE_SUMMARY_SQL = """
SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS users, avg(session_duration_sec) AS avg_session_sec
FROM click_events GROUP BY event_type
"""

DAILY_COUNTS_SQL = """
SELECT event_date, event_type, count(DISTINCT event_id) AS events FROM click_events GROUP BY event_date, event_type
"""

DISTINCT_EVENTS_SQL = """
SELECT DISTINCT * FROM click_events
"""

RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, date_trunc('month', event_date) AS m FROM click_events),
first AS (SELECT user_id, min(m) AS f FROM active GROUP BY user_id),
users AS (
    SELECT f, datediff('month', f, m) AS months_later, count(*) AS users FROM active JOIN first USING (user_id) GROUP BY ALL
)
SELECT strftime(u.f, '%Y-%m') AS cohort_month, CAST(u.months_later AS INTEGER) AS months_later, u.users,
       u.users / c.users AS retention
FROM users u JOIN users c ON u.f = c.f AND c.months_later = 0
"""

PURCHASE_FUNNEL_SQL = """
WITH steps AS (SELECT DISTINCT user_id, event_date, event_type FROM click_events)
SELECT v.event_date, count(DISTINCT v.user_id) AS viewers, count(DISTINCT c.user_id) AS clickers,
       count(DISTINCT p.user_id) AS buyers
FROM steps v
LEFT JOIN steps c ON c.user_id = v.user_id AND c.event_type = 'click' AND c.event_date BETWEEN v.event_date AND v.event_date + 7
LEFT JOIN steps p ON p.user_id = c.user_id AND p.event_type = 'purchase' AND p.event_date BETWEEN c.event_date AND v.event_date + 7
WHERE v.event_type = 'view' AND v.event_date IS NOT NULL
GROUP BY v.event_date
"""

ACTIVE_USERS_SQL = """
WITH daily AS (SELECT DISTINCT event_date, user_id FROM click_events),
days AS (SELECT DISTINCT event_date FROM daily)
SELECT days.event_date,
       count(DISTINCT user_id) FILTER (daily.event_date = days.event_date)::DOUBLE AS users_1d,
       count(DISTINCT user_id) FILTER (daily.event_date > days.event_date - 7)::DOUBLE AS users_7d,
       count(DISTINCT user_id)::DOUBLE AS users_30d
FROM days JOIN daily ON daily.event_date > days.event_date - 30 AND daily.event_date <= days.event_date
GROUP BY days.event_date
"""
