"""Scheduled jobs over the access log: retention, attendance notices, last-access sync.

Each job returns its report as a DataFrame.  Given ``out`` (a folder), it
also writes what it changes: the kept access log, the members table, or
rows appended to the ``notifications`` sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import months_before, once, time_of_day
from deskflow.plans.access import absent_active_members_week
from deskflow.sinks import notifications, post_notifications, settled, write_table
from deskflow.sources.tables import AS_OF, Source, Tables, as_of_value, now_col


def _day_bounds(day: dt.date):
    start = dt.datetime(day.year, day.month, day.day)
    end = start + dt.timedelta(days=1)
    return (F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"), F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))


def purge_old_access_log(spark: SparkSession, source: Source, as_of=AS_OF, keep_months: int = 12,
                         out: str | None = None) -> DataFrame:
    """Retention: report access records older than ``keep_months`` calendar months; keep the rest once each.

    Late-inserted rows with an old ``entered_at`` are purged like the others.
    The kept table is written with one row per access_id, so a rerun on it
    purges nothing new.
    """
    t = Tables.of(spark, source)
    cutoff = months_before(as_of, keep_months)
    purged = once(t.access_log.where(F.col("entered_at") < cutoff).select("access_id", "entered_at"), "access_id")
    if out:
        purged = settled(purged)
        kept = once(t.access_log.where(F.col("entered_at") >= cutoff), "access_id")
        write_table(kept, out, "access_log")
    return purged


PURGE_OLD_ACCESS_LOG_SQL = """
SELECT DISTINCT access_id, entered_at FROM access_log
WHERE entered_at < TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 1 YEAR
"""


def attendance_by_day(rows: DataFrame) -> DataFrame:
    """Per calendar day: allowed entries, distinct members, rejections and peak hour.

    ``rows`` must hold each access_id once.  The peak hour is picked from a
    (day, hour) pre-aggregate, so no day's rows are ever gathered in one place.
    """
    r = rows.select(F.to_date("entered_at").alias("day"), F.hour("entered_at").alias("hour"), "member_id", "result")
    allowed = r.where(F.col("result") == "Allowed")
    hourly = allowed.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("n"))
    peak = hourly.groupBy("day").agg(
        F.sum("n").alias("entries"),
        F.max_by("hour", F.struct(F.col("n"), -F.col("hour"))).alias("peak_hour"))
    members = allowed.where(F.col("member_id").isNotNull()).groupBy("day").agg(
        F.count_distinct("member_id").alias("members"))
    days = r.groupBy("day").agg(F.count(F.when(F.col("result") == "Rejected", 1)).alias("rejections"))
    out = days.join(peak, "day", "left").join(members, "day", "left")
    return out.select(
        "day",
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.col("rejections").cast("bigint"),
        F.col("peak_hour").cast("int"),
    )


def daily_attendance_report(spark: SparkSession, source: Source, as_of=AS_OF, day: dt.date | None = None,
                            out: str | None = None) -> DataFrame:
    """Attendance notice for one day (default: the day before the business day), posted to reception."""
    t = Tables.of(spark, source)
    day = day or (as_of_value(as_of).date() - dt.timedelta(days=1))
    start, end = _day_bounds(day)
    rows = once(t.access_log.where((F.col("entered_at") >= start) & (F.col("entered_at") < end))
                .select("access_id", "member_id", "entered_at", "result"), "access_id")
    stats = attendance_by_day(rows)
    one = spark.range(1).select(F.lit(day).alias("day")).join(stats, "day", "left")
    report = one.select(
        "day",
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.coalesce("rejections", F.lit(0)).cast("bigint").alias("rejections"),
        "peak_hour",
        F.lit("Reception").alias("recipient"),
    )
    report = report.withColumn("message", F.format_string(
        "Attendance %s: %d entries, %d members, %d rejections, peak hour %s", F.col("day").cast("string"),
        "entries", "members", "rejections", F.coalesce(F.col("peak_hour").cast("string"), F.lit("none"))))
    if out:
        post_notifications(spark, notifications(report, "daily_attendance", None, "Reception",
                                                F.lit("Daily attendance"), F.col("message"), now_col(as_of)), out,
                           keys=("kind", "subject", "message"))
    return report


DAILY_ATTENDANCE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM access_log WHERE CAST(entered_at AS DATE) = DATE '2026-06-14'),
h AS (SELECT hour(entered_at) AS hour, count(*) AS n FROM r WHERE result = 'Allowed' GROUP BY 1),
s AS (SELECT DATE '2026-06-14' AS day,
        (SELECT count(*) FROM r WHERE result = 'Allowed') AS entries,
        (SELECT count(DISTINCT member_id) FROM r WHERE result = 'Allowed') AS members,
        (SELECT count(*) FROM r WHERE result = 'Rejected') AS rejections,
        (SELECT CAST(hour AS INTEGER) FROM h ORDER BY n DESC, hour LIMIT 1) AS peak_hour)
SELECT *, 'Reception' AS recipient,
  printf('Attendance %s: %d entries, %d members, %d rejections, peak hour %s', day,
         entries, members, rejections, coalesce(CAST(peak_hour AS VARCHAR), 'none')) AS message
FROM s
"""


def weekly_inactive_members_report(spark: SparkSession, source: Source, as_of=AS_OF,
                                   out: str | None = None) -> DataFrame:
    """Count of Active members with no allowed entry in the last seven days, posted to the administrator."""
    t = Tables.of(spark, source)
    n = absent_active_members_week(spark, t, as_of).select(F.count(F.lit(1))).scalar()
    report = spark.range(1).select(
        n.alias("inactive"), F.lit("Administrator").alias("recipient"),
        F.format_string("%d active members without an entry in the last 7 days", n).alias("message"),
        now_col(as_of).alias("created_at"))
    if out:
        post_notifications(spark, notifications(report, "weekly_inactive", None, "Administrator",
                                                F.lit("Inactive members"), F.col("message"), F.col("created_at")),
                           out, keys=("kind", "created_at"))
    return report


WEEKLY_INACTIVE_MEMBERS_REPORT_SQL = """
SELECT count(*) AS inactive, 'Administrator' AS recipient,
       printf('%d active members without an entry in the last 7 days', count(*)) AS message,
       TIMESTAMP '2026-06-15 00:00:00' AS created_at
FROM members m
WHERE m.status = 'Active' AND NOT EXISTS (
  SELECT 1 FROM access_log a WHERE a.member_id = m.member_id AND a.result = 'Allowed'
    AND a.entered_at >= TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 7 DAY)
"""


def out_of_hours_alert(spark: SparkSession, source: Source, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Alert the administrator about yesterday's allowed entries before 07:00:00 or after 20:00:00."""
    t = Tables.of(spark, source)
    day = as_of_value(as_of).date() - dt.timedelta(days=1)
    start, end = _day_bounds(day)
    tod = time_of_day("entered_at")
    rows = (t.access_log.where((F.col("result") == "Allowed") & (F.col("entered_at") >= start)
                               & (F.col("entered_at") < end) & ((tod < "07:00:00") | (tod > "20:00:00")))
            .select("access_id"))
    n = rows.select(F.count_distinct("access_id")).scalar()
    report = (spark.range(1).select(F.lit(day).alias("day"), n.alias("n"))
              .where(F.col("n") > 0)
              .select("day", "n", F.lit("Administrator").alias("recipient"),
                      F.format_string("%d allowed entries outside 07:00-20:00 on %s", F.col("n"),
                                      F.col("day").cast("string")).alias("message")))
    if out:
        post_notifications(spark, notifications(report, "out_of_hours", None, "Administrator",
                                                F.lit("Out-of-hours entries"), F.col("message"), now_col(as_of)),
                           out, keys=("kind", "created_at"))
    return report


OUT_OF_HOURS_ALERT_SQL = """
SELECT DATE '2026-06-14' AS day, count(DISTINCT access_id) AS n, 'Administrator' AS recipient,
       printf('%d allowed entries outside 07:00-20:00 on %s', count(DISTINCT access_id), DATE '2026-06-14') AS message
FROM access_log
WHERE result = 'Allowed' AND CAST(entered_at AS DATE) = DATE '2026-06-14'
  AND (strftime(entered_at, '%H:%M:%S') < '07:00:00' OR strftime(entered_at, '%H:%M:%S') > '20:00:00')
HAVING count(DISTINCT access_id) > 0
"""


def monthly_top_members(spark: SparkSession, source: Source, as_of=AS_OF, n: int = 10,
                        out: str | None = None) -> DataFrame:
    """The n members with most allowed entries in the last month, as one ' | '-joined line."""
    t = Tables.of(spark, source)
    counts = (t.access_log.where((F.col("result") == "Allowed") & (F.col("entered_at") >= months_before(as_of, 1))
                                 & F.col("member_id").isNotNull())
              .groupBy("member_id").agg(F.count_distinct("access_id").alias("entries")))
    top = (counts.join(t.members.select("member_id", "first_name", "last_name"), "member_id")
           .orderBy(F.col("entries").desc(), F.col("member_id").asc()).limit(n))
    item = F.format_string("%s %s (%d)", "first_name", "last_name", "entries")
    packed = top.agg(F.array_sort(F.collect_list(F.struct(-F.col("entries"), F.col("member_id"), item.alias("item"))))
                     .alias("items"))
    report = packed.select(
        F.array_join(F.transform("items", lambda x: x["item"]), " | ").alias("ranking"),
        F.size("items").cast("int").alias("members_listed"),
        F.lit("Administrator").alias("recipient"))
    if out:
        post_notifications(spark, notifications(report, "monthly_top", None, "Administrator",
                                                F.lit("Top members"), F.col("ranking"), now_col(as_of)),
                           out, keys=("kind", "created_at"))
    return report


MONTHLY_TOP_MEMBERS_SQL = """
WITH c AS (SELECT m.member_id, m.first_name, m.last_name, count(DISTINCT a.access_id) AS n
           FROM access_log a JOIN members m ON m.member_id = a.member_id
           WHERE a.result = 'Allowed' AND a.entered_at >= TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 1 MONTH
           GROUP BY m.member_id, m.first_name, m.last_name ORDER BY n DESC, m.member_id LIMIT 10)
SELECT coalesce(string_agg(first_name || ' ' || last_name || ' (' || n || ')', ' | ' ORDER BY n DESC, member_id), '')
         AS ranking,
       CAST(count(*) AS INTEGER) AS members_listed, 'Administrator' AS recipient
FROM c
"""


def sync_last_access(spark: SparkSession, source: Source, out: str | None = None) -> DataFrame:
    """Members whose stored last access time differs from the latest allowed entry in the log."""
    t = Tables.of(spark, source)
    computed = (t.access_log.where((F.col("result") == "Allowed") & F.col("member_id").isNotNull())
                .groupBy("member_id").agg(F.max("entered_at").alias("computed")))
    if out:
        computed = settled(computed)
    m = t.members.join(computed, "member_id", "left")
    report = m.where(~F.col("last_access_at").eqNullSafe(F.col("computed"))).select(
        "member_id", F.col("last_access_at").alias("stored"), "computed")
    if out:
        write_table(m.withColumn("last_access_at", F.col("computed")).drop("computed")
                    .select(*t.members.columns), out, "members")
    return report


SYNC_LAST_ACCESS_SQL = """
WITH c AS (SELECT member_id, max(entered_at) AS computed FROM access_log WHERE result = 'Allowed'
           GROUP BY member_id)
SELECT m.member_id, m.last_access_at AS stored, c.computed
FROM members m LEFT JOIN c USING (member_id)
WHERE m.last_access_at IS DISTINCT FROM c.computed
"""
