"""Door-access reports over the access log.

The access log is the largest table and its feed re-delivers some rows as
identical copies, so every report filters and projects first and keeps one
row per ``access_id`` afterwards (the copies agree on every column).  Counts
per member are aggregated before member names are joined, so the join sees
one row per member instead of one per entry; the house guest account, which
makes about a tenth of all entries, is then a single row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import (
    days_before, hours_between, minutes_between, minutes_to_hours, mentions, months_before, once,
    time_of_day, weekday, weekday_name,
)
from deskflow.functions.measures import in_force_on, memberships_with_end
from deskflow.sources.tables import AS_OF, Source, Tables, as_of_value, now_col, today_col


def _allowed(t: Tables) -> DataFrame:
    return t.access_log.where(F.col("result") == "Allowed")


def _day_range(col: str, day: dt.date):
    start = F.lit(dt.datetime(day.year, day.month, day.day).isoformat(sep=" ")).cast("timestamp_ntz")
    nxt = day + dt.timedelta(days=1)
    end = F.lit(dt.datetime(nxt.year, nxt.month, nxt.day).isoformat(sep=" ")).cast("timestamp_ntz")
    return (F.col(col) >= start) & (F.col(col) < end)


def _names(t: Tables) -> DataFrame:
    return t.members.select("member_id", "first_name", "last_name")


def _top(df: DataFrame, count_col: str, key: str, n: int) -> DataFrame:
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)


def entries_today(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """All access attempts of the business day, with the member's name when known."""
    t = Tables.of(spark, source)
    day = as_of_value(as_of).date()
    a = once(t.access_log.where(_day_range("entered_at", day))
             .select("access_id", "member_id", "entered_at", "result"), "access_id")
    return a.join(_names(t), "member_id", "left").select(
        "access_id", "first_name", "last_name", "entered_at", "result")


ENTRIES_TODAY_SQL = """
SELECT a.access_id, m.first_name, m.last_name, a.entered_at, a.result
FROM (SELECT DISTINCT * FROM access_log) a LEFT JOIN members m ON m.member_id = a.member_id
WHERE CAST(a.entered_at AS DATE) = DATE '2026-06-15'
"""


def frequent_visitors_month(spark: SparkSession, source: Source, as_of=AS_OF, min: int = 20) -> DataFrame:
    """Members with more than ``min`` allowed entries in the calendar month of the business day."""
    t = Tables.of(spark, source)
    now = as_of_value(as_of)
    first = dt.date(now.year, now.month, 1)
    nxt = dt.date(now.year + (now.month == 12), now.month % 12 + 1, 1)
    a = _allowed(t).where(
        (F.col("entered_at") >= F.lit(first).cast("timestamp_ntz"))
        & (F.col("entered_at") < F.lit(nxt).cast("timestamp_ntz"))
    )
    counts = a.groupBy("member_id").agg(F.count_distinct("access_id").alias("entries"))
    return (counts.where(F.col("entries") > min).join(_names(t), "member_id")
            .select("member_id", "first_name", "last_name", "entries"))


FREQUENT_VISITORS_MONTH_SQL = """
SELECT m.member_id, m.first_name, m.last_name, count(DISTINCT a.access_id) AS entries
FROM access_log a JOIN members m ON m.member_id = a.member_id
WHERE a.result = 'Allowed' AND year(a.entered_at) = 2026 AND month(a.entered_at) = 6
GROUP BY m.member_id, m.first_name, m.last_name
HAVING count(DISTINCT a.access_id) > 20
"""


def _recent_visitors(t: Tables, as_of) -> DataFrame:
    return _allowed(t).where(F.col("entered_at") >= days_before(as_of, 7)).select("member_id")


def absent_active_members_week(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Active members without an allowed entry in the seven days before the business time."""
    t = Tables.of(spark, source)
    active = t.members.where(F.col("status") == "Active").select("member_id", "first_name", "last_name")
    return active.join(_recent_visitors(t, as_of), "member_id", "left_anti")


ABSENT_ACTIVE_MEMBERS_WEEK_SQL = """
SELECT m.member_id, m.first_name, m.last_name FROM members m
WHERE m.status = 'Active' AND NOT EXISTS (
  SELECT 1 FROM access_log a WHERE a.member_id = m.member_id AND a.result = 'Allowed'
    AND a.entered_at >= TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 7 DAY)
"""


def entries_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Allowed entries per day of the week (1 = Sunday), with the English day name."""
    t = Tables.of(spark, source)
    a = _allowed(t).select("access_id", weekday("entered_at").alias("weekday"))
    return (a.groupBy("weekday").agg(F.count_distinct("access_id").alias("entries"))
            .select(F.col("weekday").cast("int"), weekday_name(F.make_date(F.lit(2023), F.lit(1), F.col("weekday")))
                    .alias("day_name"), "entries"))


ENTRIES_BY_WEEKDAY_SQL = """
SELECT CAST(dayofweek(entered_at) + 1 AS INTEGER) AS weekday, dayname(min(entered_at)) AS day_name,
       count(DISTINCT access_id) AS entries
FROM access_log WHERE result = 'Allowed' GROUP BY 1
"""


def most_frequent_visitors(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """The n members with most allowed entries, ties to the smaller member_id."""
    t = Tables.of(spark, source)
    counts = (_allowed(t).where(F.col("member_id").isNotNull())
              .groupBy("member_id").agg(F.count_distinct("access_id").alias("entries")))
    named = counts.join(_names(t), "member_id")
    return _top(named, "entries", "member_id", n).select("member_id", "first_name", "last_name", "entries")


MOST_FREQUENT_VISITORS_SQL = """
SELECT m.member_id, m.first_name, m.last_name, count(DISTINCT a.access_id) AS entries
FROM access_log a JOIN members m ON m.member_id = a.member_id
WHERE a.result = 'Allowed'
GROUP BY m.member_id, m.first_name, m.last_name
ORDER BY entries DESC, m.member_id LIMIT 10
"""


def out_of_hours_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Access attempts before 07:00:00 or after 20:00:00, any result."""
    t = Tables.of(spark, source)
    tod = time_of_day("entered_at")
    a = once(t.access_log.where((tod < "07:00:00") | (tod > "20:00:00"))
             .select("access_id", "member_id", "entered_at", "result"), "access_id")
    return a.join(_names(t), "member_id", "left").select(
        "access_id", "first_name", "last_name", "entered_at", "result")


OUT_OF_HOURS_ENTRIES_SQL = """
SELECT a.access_id, m.first_name, m.last_name, a.entered_at, a.result
FROM (SELECT DISTINCT * FROM access_log) a LEFT JOIN members m ON m.member_id = a.member_id
WHERE strftime(a.entered_at, '%H:%M:%S') < '07:00:00' OR strftime(a.entered_at, '%H:%M:%S') > '20:00:00'
"""


def membership_rejections(spark: SparkSession, source: Source) -> DataFrame:
    """Rejected attempts whose reason mentions the membership (case and accents ignored)."""
    t = Tables.of(spark, source)
    a = once(t.access_log.where((F.col("result") == "Rejected")
                                & mentions("reject_reason", "membresia", "membership"))
             .select("access_id", "member_id", "entered_at", "reject_reason"), "access_id")
    return a.join(_names(t), "member_id", "left").select(
        "access_id", "first_name", "last_name", "entered_at", "reject_reason")


MEMBERSHIP_REJECTIONS_SQL = """
SELECT a.access_id, m.first_name, m.last_name, a.entered_at, a.reject_reason
FROM (SELECT DISTINCT * FROM access_log) a LEFT JOIN members m ON m.member_id = a.member_id
WHERE a.result = 'Rejected'
  AND (strip_accents(lower(a.reject_reason)) LIKE '%membresia%'
       OR strip_accents(lower(a.reject_reason)) LIKE '%membership%')
"""


def weekend_only_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Members all of whose allowed entries fall on Saturday or Sunday."""
    t = Tables.of(spark, source)
    wd = weekday("entered_at")
    per_member = (_allowed(t).where(F.col("member_id").isNotNull())
                  .groupBy("member_id")
                  .agg(F.max(F.when(wd.between(2, 6), 1).otherwise(0)).alias("weekday_seen")))
    return (per_member.where(F.col("weekday_seen") == 0).join(_names(t), "member_id")
            .select("member_id", "first_name", "last_name"))


WEEKEND_ONLY_VISITORS_SQL = """
SELECT m.member_id, m.first_name, m.last_name
FROM members m JOIN access_log a ON a.member_id = m.member_id AND a.result = 'Allowed'
GROUP BY m.member_id, m.first_name, m.last_name
HAVING max(CASE WHEN dayofweek(a.entered_at) BETWEEN 1 AND 5 THEN 1 ELSE 0 END) = 0
"""


def multiple_daily_entries(spark: SparkSession, source: Source, min: int = 2) -> DataFrame:
    """(member, day) pairs with more than ``min`` allowed entries."""
    t = Tables.of(spark, source)
    counts = (_allowed(t).where(F.col("member_id").isNotNull())
              .groupBy("member_id", F.to_date("entered_at").alias("day"))
              .agg(F.count_distinct("access_id").alias("entries")))
    return (counts.where(F.col("entries") > min).join(_names(t), "member_id")
            .select("member_id", "first_name", "last_name", "day", "entries"))


MULTIPLE_DAILY_ENTRIES_SQL = """
SELECT m.member_id, m.first_name, m.last_name, CAST(a.entered_at AS DATE) AS day,
       count(DISTINCT a.access_id) AS entries
FROM access_log a JOIN members m ON m.member_id = a.member_id
WHERE a.result = 'Allowed'
GROUP BY m.member_id, m.first_name, m.last_name, CAST(a.entered_at AS DATE)
HAVING count(DISTINCT a.access_id) > 2
"""


def daily_entries_last_month(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Allowed entries per day since one calendar month before the business time."""
    t = Tables.of(spark, source)
    a = _allowed(t).where(F.col("entered_at") >= months_before(as_of, 1))
    return a.groupBy(F.to_date("entered_at").alias("day")).agg(F.count_distinct("access_id").alias("entries"))


DAILY_ENTRIES_LAST_MONTH_SQL = """
SELECT CAST(entered_at AS DATE) AS day, count(DISTINCT access_id) AS entries
FROM access_log
WHERE result = 'Allowed' AND entered_at >= TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 1 MONTH
GROUP BY 1
"""


def entries_without_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Members who entered at least once but never booked a space."""
    t = Tables.of(spark, source)
    entered = _allowed(t).select("member_id")
    return (_names(t).join(entered, "member_id", "left_semi")
            .join(t.bookings.select("member_id"), "member_id", "left_anti"))


ENTRIES_WITHOUT_BOOKINGS_SQL = """
SELECT m.member_id, m.first_name, m.last_name FROM members m
WHERE EXISTS (SELECT 1 FROM access_log a WHERE a.member_id = m.member_id AND a.result = 'Allowed')
  AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.member_id = m.member_id)
"""


def busiest_days(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """The n days with most allowed entries, ties to the earlier day."""
    t = Tables.of(spark, source)
    per_day = _allowed(t).groupBy(F.to_date("entered_at").alias("day")).agg(
        F.count_distinct("access_id").alias("entries"))
    return _top(per_day, "entries", "day", n)


BUSIEST_DAYS_SQL = """
SELECT CAST(entered_at AS DATE) AS day, count(DISTINCT access_id) AS entries
FROM access_log WHERE result = 'Allowed'
GROUP BY 1 ORDER BY entries DESC, day LIMIT 10
"""


def open_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Allowed entries with no recorded exit."""
    t = Tables.of(spark, source)
    a = once(_allowed(t).where(F.col("exited_at").isNull())
             .select("access_id", "member_id", "entered_at"), "access_id")
    return a.join(_names(t), "member_id", "left").select(
        "access_id", "member_id", "first_name", "last_name", "entered_at")


OPEN_VISITS_SQL = """
SELECT a.access_id, a.member_id, m.first_name, m.last_name, a.entered_at
FROM (SELECT DISTINCT * FROM access_log) a LEFT JOIN members m ON m.member_id = a.member_id
WHERE a.result = 'Allowed' AND a.exited_at IS NULL
"""


def entries_of_expired_members(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Access attempts of members with an Expired membership and none in force on the business day."""
    t = Tables.of(spark, source)
    expired = t.memberships.where(F.col("status") == "Expired").select("member_id")
    in_force = in_force_on(today_col(as_of), t).select("member_id")
    who = (t.members.select("member_id", "first_name")
           .join(expired, "member_id", "left_semi").join(in_force, "member_id", "left_anti"))
    a = once(t.access_log.select("access_id", "member_id", "entered_at"), "access_id")
    return a.join(who, "member_id").select("access_id", "first_name", "entered_at")


ENTRIES_OF_EXPIRED_MEMBERS_SQL = """
WITH ms AS (
  SELECT ms.*, CASE WHEN ms.end_date IS NULL OR ms.end_date <= ms.start_date
                    THEN ms.start_date + p.duration_days ELSE ms.end_date END AS eff_end
  FROM memberships ms LEFT JOIN plan_types p ON p.plan_type_id = ms.plan_type_id)
SELECT DISTINCT a.access_id, m.first_name, a.entered_at
FROM access_log a JOIN members m ON m.member_id = a.member_id
WHERE EXISTS (SELECT 1 FROM memberships x WHERE x.member_id = m.member_id AND x.status = 'Expired')
  AND NOT EXISTS (SELECT 1 FROM ms WHERE ms.member_id = m.member_id AND ms.status = 'Active'
                  AND ms.start_date <= DATE '2026-06-15' AND DATE '2026-06-15' <= ms.eff_end)
"""


def entries_per_company(spark: SparkSession, source: Source) -> DataFrame:
    """Allowed entries per company through its members."""
    t = Tables.of(spark, source)
    per_member = (_allowed(t).where(F.col("member_id").isNotNull())
                  .select("member_id", "access_id").dropDuplicates(["access_id"])
                  .groupBy("member_id").agg(F.count(F.lit(1)).alias("entries")))
    companies = t.companies.select("company_id", F.col("name").alias("company_name"))
    return (per_member.join(t.members.select("member_id", "company_id"), "member_id")
            .join(companies, "company_id")
            .groupBy("company_id", "company_name").agg(F.sum("entries").alias("entries")))


ENTRIES_PER_COMPANY_SQL = """
SELECT c.company_id, c.name AS company_name, count(DISTINCT a.access_id) AS entries
FROM access_log a JOIN members m ON m.member_id = a.member_id
JOIN companies c ON c.company_id = m.company_id
WHERE a.result = 'Allowed'
GROUP BY c.company_id, c.name
"""


def paying_members_never_entered(spark: SparkSession, source: Source) -> DataFrame:
    """Members with an Active membership (dates not checked) and no allowed entry ever."""
    t = Tables.of(spark, source)
    active = t.memberships.where(F.col("status") == "Active").select("member_id")
    return (_names(t).join(active, "member_id", "left_semi")
            .join(_allowed(t).select("member_id"), "member_id", "left_anti"))


PAYING_MEMBERS_NEVER_ENTERED_SQL = """
SELECT m.member_id, m.first_name, m.last_name FROM members m
WHERE EXISTS (SELECT 1 FROM memberships x WHERE x.member_id = m.member_id AND x.status = 'Active')
  AND NOT EXISTS (SELECT 1 FROM access_log a WHERE a.member_id = m.member_id AND a.result = 'Allowed')
"""


def qr_rejections(spark: SparkSession, source: Source) -> DataFrame:
    """Rejected attempts whose reason mentions a QR code (case and accents ignored)."""
    t = Tables.of(spark, source)
    a = once(t.access_log.where((F.col("result") == "Rejected") & mentions("reject_reason", "qr"))
             .select("access_id", "member_id", "presented_code", "reject_reason"), "access_id")
    return a.join(t.members.select("member_id", "first_name"), "member_id", "left").select(
        "access_id", "first_name", "presented_code", "reject_reason")


QR_REJECTIONS_SQL = """
SELECT a.access_id, m.first_name, a.presented_code, a.reject_reason
FROM (SELECT DISTINCT * FROM access_log) a LEFT JOIN members m ON m.member_id = a.member_id
WHERE a.result = 'Rejected' AND strip_accents(lower(a.reject_reason)) LIKE '%qr%'
"""


def avg_entries_per_member(spark: SparkSession, source: Source) -> DataFrame:
    """Mean number of allowed entries per member id that entered (unknown ids included)."""
    t = Tables.of(spark, source)
    per_member = (_allowed(t).where(F.col("member_id").isNotNull())
                  .groupBy("member_id").agg(F.count_distinct("access_id").alias("entries")))
    return per_member.agg(
        F.round(F.avg(F.col("entries").cast("decimal(20,0)")), 2).cast("decimal(14,2)").alias("avg_entries"))


AVG_ENTRIES_PER_MEMBER_SQL = """
SELECT CAST(round(avg(CAST(entries AS DECIMAL(20,0))), 2) AS DECIMAL(14,2)) AS avg_entries
FROM (SELECT member_id, count(DISTINCT access_id) AS entries FROM access_log
      WHERE result = 'Allowed' AND member_id IS NOT NULL GROUP BY member_id)
"""


def top_visitors_by_time_band(spark: SparkSession, source: Source, band: str = "morning",
                              n: int = 10) -> DataFrame:
    """The n members with most allowed entries before 12:00 ('morning') or from 18:00 ('evening')."""
    t = Tables.of(spark, source)
    hour = F.hour("entered_at")
    if band == "morning":
        in_band = hour < 12
    elif band == "evening":
        in_band = hour >= 18
    else:
        raise ValueError(f"unknown band {band!r}")
    counts = (_allowed(t).where(in_band & F.col("member_id").isNotNull())
              .groupBy("member_id").agg(F.count_distinct("access_id").alias("entries")))
    named = counts.join(_names(t), "member_id")
    return _top(named, "entries", "member_id", n).select("member_id", "first_name", "last_name", "entries")


TOP_VISITORS_BY_TIME_BAND_SQL = """
SELECT m.member_id, m.first_name, m.last_name, count(DISTINCT a.access_id) AS entries
FROM access_log a JOIN members m ON m.member_id = a.member_id
WHERE a.result = 'Allowed' AND hour(a.entered_at) < 12
GROUP BY m.member_id, m.first_name, m.last_name
ORDER BY entries DESC, m.member_id LIMIT 10
"""


def cancellations_by_never_entered(spark: SparkSession, source: Source) -> DataFrame:
    """Cancelled bookings of existing members who never had an allowed entry."""
    t = Tables.of(spark, source)
    never = _names(t).join(_allowed(t).select("member_id"), "member_id", "left_anti")
    b = t.bookings.where(F.col("status") == "Cancelled").select("booking_id", "member_id", "cancel_reason")
    return b.join(never, "member_id").select("booking_id", "first_name", "last_name", "cancel_reason")


CANCELLATIONS_BY_NEVER_ENTERED_SQL = """
SELECT b.booking_id, m.first_name, m.last_name, b.cancel_reason
FROM bookings b JOIN members m ON m.member_id = b.member_id
WHERE b.status = 'Cancelled'
  AND NOT EXISTS (SELECT 1 FROM access_log a WHERE a.member_id = m.member_id AND a.result = 'Allowed')
"""


def monthly_access_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Allowed entries per member per calendar month."""
    t = Tables.of(spark, source)
    a = _allowed(t).where(F.col("member_id").isNotNull())
    return (a.groupBy("member_id", F.year("entered_at").alias("year"), F.month("entered_at").alias("month"))
            .agg(F.count_distinct("access_id").alias("entries")))


MONTHLY_ACCESS_COUNTS_SQL = """
SELECT member_id, CAST(year(entered_at) AS INTEGER) AS year, CAST(month(entered_at) AS INTEGER) AS month,
       count(DISTINCT access_id) AS entries
FROM access_log WHERE result = 'Allowed' AND member_id IS NOT NULL
GROUP BY 1, 2, 3
"""


def visit_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Length in hours of every recorded visit (0 while still inside, negative for bad rows)."""
    t = Tables.of(spark, source)
    a = once(t.access_log.select("access_id", "member_id", "entered_at", "exited_at"), "access_id")
    hours = F.when(F.col("exited_at").isNull(), F.lit(0)).otherwise(
        minutes_to_hours(minutes_between("entered_at", "exited_at")))
    return a.select("access_id", "member_id", hours.cast("decimal(10,2)").alias("hours"))


VISIT_HOURS_SQL = """
SELECT access_id, member_id,
  CAST(CASE WHEN exited_at IS NULL THEN 0 ELSE
    round(CAST((epoch_us(exited_at) - epoch_us(entered_at)) // 60000000 AS DECIMAL(20,0)) / 60, 2) END
    AS DECIMAL(10,2)) AS hours
FROM (SELECT DISTINCT * FROM access_log)
"""


def approx_daily_unique_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Dashboard: distinct members with an allowed entry per day.

    Entries are reduced to one row per day and member before they are
    counted, so the exact count costs little more than an estimate.
    """
    t = Tables.of(spark, source)
    days = _allowed(t).where(F.col("member_id").isNotNull()).select(F.to_date("entered_at").alias("day"), "member_id")
    return days.distinct().groupBy("day").agg(F.count(F.lit(1)).alias("visitors"))


EXACT_DAILY_UNIQUE_VISITORS_SQL = """
SELECT CAST(entered_at AS DATE) AS day, count(DISTINCT member_id) AS visitors
FROM access_log WHERE result = 'Allowed' AND member_id IS NOT NULL GROUP BY 1
"""


def members_never_entered(spark: SparkSession, source: Source) -> DataFrame:
    """Members with no allowed entry in the access log."""
    t = Tables.of(spark, source)
    return _names(t).join(_allowed(t).select("member_id"), "member_id", "left_anti")


MEMBERS_NEVER_ENTERED_SQL = """
SELECT m.member_id, m.first_name, m.last_name FROM members m
WHERE NOT EXISTS (SELECT 1 FROM access_log a WHERE a.member_id = m.member_id AND a.result = 'Allowed')
"""


def access_membership_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Allowed entries whose member had no membership in force on the entry's own date.

    The check is an equi-join on member plus a range condition on the date;
    memberships of one member are few, so the join is linear in the log.
    """
    t = Tables.of(spark, source)
    a = once(_allowed(t).where(F.col("member_id").isNotNull())
             .select("access_id", "member_id", "entered_at"), "access_id")
    ms = (memberships_with_end(t).where(F.col("status") == "Active")
          .select("member_id", "start_date", "eff_end"))
    day = F.to_date(a["entered_at"])
    bad = a.join(ms, (a["member_id"] == ms["member_id"]) & (ms["start_date"] <= day) & (day <= ms["eff_end"]), "left_anti")
    return bad.select("access_id", "member_id", "entered_at",
                      F.lit("Rejected").alias("expected_result"), F.lit("no membership in force").alias("reason"))


ACCESS_MEMBERSHIP_VALIDATION_SQL = """
WITH ms AS (
  SELECT ms.*, CASE WHEN ms.end_date IS NULL OR ms.end_date <= ms.start_date
                    THEN ms.start_date + p.duration_days ELSE ms.end_date END AS eff_end
  FROM memberships ms LEFT JOIN plan_types p ON p.plan_type_id = ms.plan_type_id)
SELECT DISTINCT a.access_id, a.member_id, a.entered_at, 'Rejected' AS expected_result,
       'no membership in force' AS reason
FROM access_log a
WHERE a.result = 'Allowed' AND a.member_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ms WHERE ms.member_id = a.member_id AND ms.status = 'Active'
                  AND ms.start_date <= CAST(a.entered_at AS DATE) AND CAST(a.entered_at AS DATE) <= ms.eff_end)
"""


def badge_owner_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Every badge code with the member it admits, 0 when the badge or the member is not active."""
    t = Tables.of(spark, source)
    b = t.members.select("member_id", "status", F.explode("badges").alias("b"))
    owner = F.when(F.col("b.active") & (F.col("status") == "Active"), F.col("member_id")).otherwise(F.lit(0))
    return b.select(F.col("b.code").alias("code"), F.col("b.badge_id").alias("badge_id"),
                    F.col("b.kind").alias("kind"), owner.cast("bigint").alias("owner"))


BADGE_OWNER_LOOKUP_SQL = """
SELECT b.code, b.badge_id, b.kind,
       CAST(CASE WHEN b.active AND m.status = 'Active' THEN m.member_id ELSE 0 END AS BIGINT) AS owner
FROM (SELECT member_id, status, unnest(badges) AS b FROM members) m
CROSS JOIN LATERAL (SELECT m.b.code AS code, m.b.badge_id AS badge_id, m.b.kind AS kind, m.b.active AS active) b
"""
