"""Member and membership reports, and the per-member measures.

Memberships are history (one row per purchase or renewal); "in force"
always means status 'Active' with the business day inside the effective
dates.  Per-member facts are aggregated per ``member_id`` first and joined
to ``members`` afterwards, so each join carries one row per member.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import money, percent, shift_months
from deskflow.functions.measures import (
    debtors, in_force_on, members_in_force, memberships_with_end, renewals,
)
from deskflow.sources.schema import OPEN_INVOICE
from deskflow.sources.tables import AS_OF, Source, Tables, as_of_value, now_col, today_col


def _names(t: Tables) -> DataFrame:
    return t.members.select("member_id", "first_name", "last_name")


def _top(df: DataFrame, count_col: str, key: str, n: int) -> DataFrame:
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)


def _plan_named(t: Tables, plan: str) -> DataFrame:
    return t.plan_types.where(F.col("name") == plan).select("plan_type_id")


def members_with_membership_in_force(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Members with an Active membership whose stored dates include the business day."""
    t = Tables.of(spark, source)
    today = today_col(as_of)
    m = (t.memberships.where((F.col("status") == "Active") & (F.col("start_date") <= today)
                             & (F.col("end_date") >= today))
         .select("member_id", "end_date").distinct())
    return m.join(_names(t), "member_id").select("member_id", "first_name", "last_name", "end_date")


MEMBERS_WITH_MEMBERSHIP_IN_FORCE_SQL = """
SELECT DISTINCT m.member_id, m.first_name, m.last_name, x.end_date
FROM memberships x JOIN members m ON m.member_id = x.member_id
WHERE x.status = 'Active' AND x.start_date <= DATE '2026-06-15' AND x.end_date >= DATE '2026-06-15'
"""


def expired_memberships_by_member(spark: SparkSession, source: Source) -> DataFrame:
    """Members with an Expired membership, one row per distinct end date."""
    t = Tables.of(spark, source)
    m = t.memberships.where(F.col("status") == "Expired").select("member_id", "end_date").distinct()
    return m.join(_names(t), "member_id").select("member_id", "first_name", "last_name", "end_date")


EXPIRED_MEMBERSHIPS_BY_MEMBER_SQL = """
SELECT DISTINCT m.member_id, m.first_name, m.last_name, x.end_date
FROM memberships x JOIN members m ON m.member_id = x.member_id
WHERE x.status = 'Expired'
"""


def suspended_members(spark: SparkSession, source: Source) -> DataFrame:
    """Members having at least one Suspended membership."""
    t = Tables.of(spark, source)
    s = t.memberships.where(F.col("status") == "Suspended").select("member_id")
    return _names(t).join(s, "member_id", "left_semi")


SUSPENDED_MEMBERS_SQL = """
SELECT m.member_id, m.first_name, m.last_name FROM members m
WHERE EXISTS (SELECT 1 FROM memberships x WHERE x.member_id = m.member_id AND x.status = 'Suspended')
"""


def members_per_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct members per plan; plans without memberships show 0."""
    t = Tables.of(spark, source)
    counts = t.memberships.groupBy("plan_type_id").agg(F.count_distinct("member_id").alias("members"))
    return (t.plan_types.select("plan_type_id", F.col("name").alias("plan_name"))
            .join(counts, "plan_type_id", "left")
            .select("plan_type_id", "plan_name", F.coalesce("members", F.lit(0)).alias("members")))


MEMBERS_PER_PLAN_SQL = """
SELECT p.plan_type_id, p.name AS plan_name, count(DISTINCT x.member_id) AS members
FROM plan_types p LEFT JOIN memberships x ON x.plan_type_id = p.plan_type_id
GROUP BY p.plan_type_id, p.name
"""


def longest_registered_members(spark: SparkSession, source: Source, as_of=AS_OF, n: int = 10) -> DataFrame:
    """The n members registered earliest, with days since registration."""
    t = Tables.of(spark, source)
    first = t.members.orderBy("registered_on", "member_id").limit(n)
    return first.select("member_id", "first_name", "last_name", "registered_on",
                        F.datediff(today_col(as_of), "registered_on").cast("int").alias("days_registered"))


LONGEST_REGISTERED_MEMBERS_SQL = """
SELECT member_id, first_name, last_name, registered_on,
       CAST(DATE '2026-06-15' - registered_on AS INTEGER) AS days_registered
FROM members ORDER BY registered_on, member_id LIMIT 10
"""


def headcount_per_company(spark: SparkSession, source: Source) -> DataFrame:
    """Members of every company; 0 for companies without members."""
    t = Tables.of(spark, source)
    counts = t.members.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("members"))
    return (t.companies.select("company_id", "name").join(counts, "company_id", "left")
            .select("company_id", "name", F.coalesce("members", F.lit(0)).alias("members")))


HEADCOUNT_PER_COMPANY_SQL = """
SELECT c.company_id, c.name, count(m.member_id) AS members
FROM companies c LEFT JOIN members m ON m.company_id = c.company_id
GROUP BY c.company_id, c.name
"""


def members_never_booked(spark: SparkSession, source: Source) -> DataFrame:
    """Members with no booking at all."""
    t = Tables.of(spark, source)
    return _names(t).join(t.bookings.select("member_id"), "member_id", "left_anti")


MEMBERS_NEVER_BOOKED_SQL = """
SELECT m.member_id, m.first_name, m.last_name FROM members m
WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.member_id = m.member_id)
"""


def members_many_upcoming_bookings_month(spark: SparkSession, source: Source, as_of=AS_OF,
                                         min: int = 5) -> DataFrame:
    """Members with more than ``min`` Pending or Confirmed bookings starting in the current month."""
    t = Tables.of(spark, source)
    now = as_of_value(as_of)
    first = dt.datetime(now.year, now.month, 1)
    nxt = shift_months(first, 1)
    b = t.bookings.where(F.col("status").isin("Pending", "Confirmed")
                         & (F.col("start_at") >= F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz"))
                         & (F.col("start_at") < F.lit(nxt.isoformat(sep=" ")).cast("timestamp_ntz")))
    counts = b.groupBy("member_id").agg(F.count(F.lit(1)).alias("bookings"))
    return (counts.where(F.col("bookings") > min).join(_names(t), "member_id")
            .select("member_id", "first_name", "last_name", "bookings"))


MEMBERS_MANY_UPCOMING_BOOKINGS_MONTH_SQL = """
SELECT m.member_id, m.first_name, m.last_name, count(*) AS bookings
FROM bookings b JOIN members m ON m.member_id = b.member_id
WHERE b.status IN ('Pending', 'Confirmed') AND year(b.start_at) = 2026 AND month(b.start_at) = 6
GROUP BY m.member_id, m.first_name, m.last_name HAVING count(*) > 5
"""


def average_member_age(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Mean age in whole years over all members, rounded half up to one decimal."""
    t = Tables.of(spark, source)
    today = as_of_value(as_of).date()
    birthday_pending = F.date_format("birth_date", "MMdd") > F.lit(today.strftime("%m%d"))
    age = F.lit(today.year) - F.year("birth_date") - F.when(birthday_pending, 1).otherwise(0)
    return t.members.agg(F.round(F.avg(age.cast("decimal(10,0)")), 1).cast("decimal(10,1)").alias("avg_age"))


AVERAGE_MEMBER_AGE_SQL = """
SELECT CAST(round(avg(CAST(2026 - year(birth_date)
         - CASE WHEN strftime(birth_date, '%m%d') > '0615' THEN 1 ELSE 0 END AS DECIMAL(10,0))), 1)
       AS DECIMAL(10,1)) AS avg_age
FROM members
"""


def members_with_many_plan_types(spark: SparkSession, source: Source, min: int = 2) -> DataFrame:
    """Members whose memberships name more than ``min`` distinct plans."""
    t = Tables.of(spark, source)
    counts = t.memberships.groupBy("member_id").agg(F.count_distinct("plan_type_id").alias("plans"))
    return (counts.where(F.col("plans") > min).join(_names(t), "member_id")
            .select("member_id", "first_name", "last_name", "plans"))


MEMBERS_WITH_MANY_PLAN_TYPES_SQL = """
SELECT m.member_id, m.first_name, m.last_name, count(DISTINCT x.plan_type_id) AS plans
FROM memberships x JOIN members m ON m.member_id = x.member_id
GROUP BY m.member_id, m.first_name, m.last_name HAVING count(DISTINCT x.plan_type_id) > 2
"""


def high_spending_members(spark: SparkSession, source: Source, min: str = "500000.00") -> DataFrame:
    """Members whose Confirmed and Completed bookings sum above ``min``."""
    t = Tables.of(spark, source)
    spend = (t.bookings.where(F.col("status").isin("Confirmed", "Completed"))
             .groupBy("member_id").agg(F.sum("amount").alias("spend")))
    return (spend.where(F.col("spend") > F.lit(min).cast("decimal(20,2)")).join(_names(t), "member_id")
            .select("member_id", "first_name", "last_name", F.col("spend").cast("decimal(20,2)")))


HIGH_SPENDING_MEMBERS_SQL = """
SELECT m.member_id, m.first_name, m.last_name, CAST(sum(b.amount) AS DECIMAL(20,2)) AS spend
FROM bookings b JOIN members m ON m.member_id = b.member_id
WHERE b.status IN ('Confirmed', 'Completed')
GROUP BY m.member_id, m.first_name, m.last_name HAVING sum(b.amount) > 500000.00
"""


def members_with_membership_and_services(spark: SparkSession, source: Source) -> DataFrame:
    """Members with at least one membership and at least one service order."""
    t = Tables.of(spark, source)
    return (_names(t).join(t.memberships.select("member_id"), "member_id", "left_semi")
            .join(t.service_orders.select("member_id"), "member_id", "left_semi"))


MEMBERS_WITH_MEMBERSHIP_AND_SERVICES_SQL = """
SELECT m.member_id, m.first_name, m.last_name FROM members m
WHERE EXISTS (SELECT 1 FROM memberships x WHERE x.member_id = m.member_id)
  AND EXISTS (SELECT 1 FROM service_orders s WHERE s.member_id = m.member_id)
"""


def premium_members_with_upcoming_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Members with an Active Premium membership and a Pending or Confirmed booking."""
    t = Tables.of(spark, source)
    premium = (t.memberships.where(F.col("status") == "Active")
               .join(_plan_named(t, "Premium"), "plan_type_id", "left_semi").select("member_id"))
    upcoming = t.bookings.where(F.col("status").isin("Pending", "Confirmed")).select("member_id")
    return _names(t).join(premium, "member_id", "left_semi").join(upcoming, "member_id", "left_semi")


PREMIUM_MEMBERS_WITH_UPCOMING_BOOKINGS_SQL = """
SELECT m.member_id, m.first_name, m.last_name FROM members m
WHERE EXISTS (SELECT 1 FROM memberships x JOIN plan_types p ON p.plan_type_id = x.plan_type_id
              WHERE x.member_id = m.member_id AND x.status = 'Active' AND p.name = 'Premium')
  AND EXISTS (SELECT 1 FROM bookings b WHERE b.member_id = m.member_id
              AND b.status IN ('Pending', 'Confirmed'))
"""


def corporate_members_with_company(spark: SparkSession, source: Source) -> DataFrame:
    """Members holding a Corporate plan membership who belong to an existing company."""
    t = Tables.of(spark, source)
    corporate = t.memberships.join(_plan_named(t, "Corporate"), "plan_type_id", "left_semi").select("member_id")
    companies = t.companies.select("company_id", F.col("name").alias("company_name"))
    return (t.members.select("member_id", "first_name", "last_name", "company_id")
            .join(corporate, "member_id", "left_semi").join(companies, "company_id")
            .select("member_id", "first_name", "last_name", "company_name"))


CORPORATE_MEMBERS_WITH_COMPANY_SQL = """
SELECT m.member_id, m.first_name, m.last_name, c.name AS company_name
FROM members m JOIN companies c ON c.company_id = m.company_id
WHERE EXISTS (SELECT 1 FROM memberships x JOIN plan_types p ON p.plan_type_id = x.plan_type_id
              WHERE x.member_id = m.member_id AND p.name = 'Corporate')
"""


def frequent_day_pass_buyers(spark: SparkSession, source: Source, min: int = 10) -> DataFrame:
    """Members who bought more than ``min`` Day plans."""
    t = Tables.of(spark, source)
    counts = (t.memberships.join(_plan_named(t, "Day"), "plan_type_id", "left_semi")
              .groupBy("member_id").agg(F.count(F.lit(1)).alias("day_passes")))
    return (counts.where(F.col("day_passes") > min).join(_names(t), "member_id")
            .select("member_id", "first_name", "last_name", "day_passes"))


FREQUENT_DAY_PASS_BUYERS_SQL = """
SELECT m.member_id, m.first_name, m.last_name, count(*) AS day_passes
FROM memberships x JOIN plan_types p ON p.plan_type_id = x.plan_type_id
JOIN members m ON m.member_id = x.member_id
WHERE p.name = 'Day'
GROUP BY m.member_id, m.first_name, m.last_name HAVING count(*) > 10
"""


def memberships_expiring_soon(spark: SparkSession, source: Source, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Active memberships ending within the next ``days`` days, with days left."""
    t = Tables.of(spark, source)
    today = as_of_value(as_of).date()
    last = today + dt.timedelta(days=days)
    m = t.memberships.where((F.col("status") == "Active") & (F.col("end_date") >= F.lit(today))
                            & (F.col("end_date") <= F.lit(last)))
    return (m.join(_names(t), "member_id")
            .select("membership_id", "member_id", "first_name", "last_name", "end_date",
                    F.datediff("end_date", F.lit(today)).cast("int").alias("days_left")))


MEMBERSHIPS_EXPIRING_SOON_SQL = """
SELECT x.membership_id, x.member_id, m.first_name, m.last_name, x.end_date,
       CAST(x.end_date - DATE '2026-06-15' AS INTEGER) AS days_left
FROM memberships x JOIN members m ON m.member_id = x.member_id
WHERE x.status = 'Active' AND x.end_date BETWEEN DATE '2026-06-15' AND DATE '2026-06-22'
"""


def recently_registered_members(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Members registered since one calendar month before the business day."""
    t = Tables.of(spark, source)
    since = shift_months(as_of_value(as_of).date(), -1)
    return (t.members.where(F.col("registered_on") >= F.lit(since))
            .select("member_id", "first_name", "last_name", "registered_on"))


RECENTLY_REGISTERED_MEMBERS_SQL = """
SELECT member_id, first_name, last_name, registered_on FROM members
WHERE registered_on >= DATE '2026-05-15'
"""


def members_with_upcoming_booking_and_debt(spark: SparkSession, source: Source) -> DataFrame:
    """Members with a Pending or Confirmed booking who also hold an open invoice."""
    t = Tables.of(spark, source)
    upcoming = t.bookings.where(F.col("status").isin("Pending", "Confirmed")).select("member_id")
    open_inv = t.invoices.where(F.col("status").isin(*OPEN_INVOICE)).select("member_id")
    return _names(t).join(upcoming, "member_id", "left_semi").join(open_inv, "member_id", "left_semi")


MEMBERS_WITH_UPCOMING_BOOKING_AND_DEBT_SQL = """
SELECT m.member_id, m.first_name, m.last_name FROM members m
WHERE EXISTS (SELECT 1 FROM bookings b WHERE b.member_id = m.member_id AND b.status IN ('Pending', 'Confirmed'))
  AND EXISTS (SELECT 1 FROM invoices i WHERE i.member_id = m.member_id
              AND i.status IN ('Pending', 'Partial', 'Overdue'))
"""


def active_member_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Active members, all members and the active share in percent."""
    t = Tables.of(spark, source)
    agg = t.members.agg(F.count(F.when(F.col("status") == "Active", 1)).alias("active"),
                        F.count(F.lit(1)).alias("total"))
    return agg.select("active", "total", percent(F.col("active"), F.col("total")).alias("pct_active"))


ACTIVE_MEMBER_RATIO_SQL = """
SELECT count(*) FILTER (WHERE status = 'Active') AS active, count(*) AS total,
       CAST(round(CAST(count(*) FILTER (WHERE status = 'Active') AS DECIMAL(20,0)) * 100
                  / NULLIF(count(*), 0), 2) AS DECIMAL(10,2)) AS pct_active
FROM members
"""


def top_companies_active_members(spark: SparkSession, source: Source, n: int = 3) -> DataFrame:
    """The n companies with most Active members, ties to the smaller company_id."""
    t = Tables.of(spark, source)
    counts = (t.members.where((F.col("status") == "Active") & F.col("company_id").isNotNull())
              .groupBy("company_id").agg(F.count(F.lit(1)).alias("active_members")))
    named = counts.join(t.companies.select("company_id", F.col("name").alias("company_name")), "company_id")
    return _top(named, "active_members", "company_id", n).select("company_id", "company_name", "active_members")


TOP_COMPANIES_ACTIVE_MEMBERS_SQL = """
SELECT c.company_id, c.name AS company_name, count(*) AS active_members
FROM members m JOIN companies c ON c.company_id = m.company_id
WHERE m.status = 'Active'
GROUP BY c.company_id, c.name ORDER BY active_members DESC, c.company_id LIMIT 3
"""


def members_above_company_average(spark: SparkSession, source: Source) -> DataFrame:
    """Members with more bookings than the average booking member of their company.

    The company average is a grouped aggregate joined back, not a window over
    the company, so one very large company is never a single task.
    """
    t = Tables.of(spark, source)
    per_member = t.bookings.groupBy("member_id").agg(F.count(F.lit(1)).alias("bookings"))
    staff = (t.members.where(F.col("company_id").isNotNull()).select("member_id", "first_name", "company_id")
             .join(per_member, "member_id"))
    company_avg = staff.groupBy("company_id").agg(F.avg(F.col("bookings").cast("decimal(20,0)")).alias("avg"))
    companies = t.companies.select("company_id", F.col("name").alias("company_name"))
    return (staff.join(company_avg, "company_id").where(F.col("bookings") > F.col("avg"))
            .join(companies, "company_id").select("member_id", "first_name", "company_name", "bookings"))


MEMBERS_ABOVE_COMPANY_AVERAGE_SQL = """
WITH cnt AS (
  SELECT m.member_id, m.first_name, m.company_id, count(*) AS bookings
  FROM members m JOIN bookings b ON b.member_id = m.member_id
  WHERE m.company_id IS NOT NULL GROUP BY m.member_id, m.first_name, m.company_id),
avg_c AS (SELECT company_id, avg(bookings) AS a FROM cnt GROUP BY company_id)
SELECT cnt.member_id, cnt.first_name, c.name AS company_name, cnt.bookings
FROM cnt JOIN avg_c USING (company_id) JOIN companies c ON c.company_id = cnt.company_id
WHERE cnt.bookings > avg_c.a
"""


def vip_members(spark: SparkSession, source: Source, as_of=AS_OF, min_bookings: int = 10,
                min_billed: str = "500000.00") -> DataFrame:
    """Members in force with many bookings and large billing (equal invoice totals counted once)."""
    t = Tables.of(spark, source)
    in_force = members_in_force(t, as_of)
    bookings = t.bookings.groupBy("member_id").agg(F.count_distinct("booking_id").alias("bookings"))
    billed = (t.invoices.where(F.col("status") != "Void").select("member_id", "total").distinct()
              .groupBy("member_id").agg(F.sum("total").alias("billed")))
    return (_names(t).join(in_force, "member_id", "left_semi").join(bookings, "member_id")
            .join(billed, "member_id")
            .where((F.col("bookings") > min_bookings) & (F.col("billed") > F.lit(min_billed).cast("decimal(20,2)")))
            .select("member_id", "first_name", "last_name", "bookings", F.col("billed").cast("decimal(20,2)")))


VIP_MEMBERS_SQL = """
WITH ms AS (
  SELECT ms.*, CASE WHEN ms.end_date IS NULL OR ms.end_date <= ms.start_date
                    THEN ms.start_date + p.duration_days ELSE ms.end_date END AS eff_end
  FROM memberships ms LEFT JOIN plan_types p ON p.plan_type_id = ms.plan_type_id),
bk AS (SELECT member_id, count(DISTINCT booking_id) AS bookings FROM bookings GROUP BY member_id),
bl AS (SELECT member_id, sum(DISTINCT total) AS billed FROM invoices WHERE status <> 'Void' GROUP BY member_id)
SELECT m.member_id, m.first_name, m.last_name, bk.bookings, CAST(bl.billed AS DECIMAL(20,2)) AS billed
FROM members m JOIN bk USING (member_id) JOIN bl USING (member_id)
WHERE EXISTS (SELECT 1 FROM ms WHERE ms.member_id = m.member_id AND ms.status = 'Active'
              AND ms.start_date <= DATE '2026-06-15' AND DATE '2026-06-15' <= ms.eff_end)
  AND bk.bookings > 10 AND bl.billed > 500000.00
"""


def member_measures(spark: SparkSession, source: Source, as_of=AS_OF, booking_status: str | None = None) -> DataFrame:
    """One row per member with the per-member measures used across the business.

    in_force / days_left (membership in force today), renewals, bookings,
    open_balance and in_debt (open invoices), last_entry and inside (access
    log).  Each measure is one grouped aggregate keyed by member_id; all are
    left-joined to members on the same key.  ``booking_status`` counts bookings
    of one status only; None counts all.
    """
    t = Tables.of(spark, source)
    today = today_col(as_of)
    force = (in_force_on(today, t).groupBy("member_id")
             .agg(F.max("eff_end").alias("end")))
    force = force.select("member_id", F.lit(True).alias("in_force"),
                         F.datediff("end", today).cast("int").alias("days_left"))
    counted = t.bookings if booking_status is None else t.bookings.where(F.col("status") == booking_status)
    bookings = counted.groupBy("member_id").agg(F.count(F.lit(1)).alias("bookings"))
    open_inv = (t.invoices.where(F.col("status").isin(*OPEN_INVOICE)).groupBy("member_id")
                .agg(F.sum("balance").alias("open_balance"), F.max(F.col("due_on") < today).alias("in_debt")))
    access = (t.access_log.where((F.col("result") == "Allowed") & F.col("member_id").isNotNull())
              .groupBy("member_id")
              .agg(F.max("entered_at").alias("last_entry"), F.max(F.col("exited_at").isNull()).alias("inside")))
    out = (t.members.select("member_id").join(force, "member_id", "left").join(renewals(t), "member_id", "left")
           .join(bookings, "member_id", "left").join(open_inv, "member_id", "left")
           .join(access, "member_id", "left"))
    return out.select(
        "member_id",
        F.coalesce("in_force", F.lit(False)).alias("in_force"),
        F.coalesce("days_left", F.lit(0)).cast("int").alias("days_left"),
        F.coalesce("renewals", F.lit(0)).cast("bigint").alias("renewals"),
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("open_balance", F.lit(0)).cast("decimal(20,2)").alias("open_balance"),
        F.coalesce("in_debt", F.lit(False)).alias("in_debt"),
        "last_entry",
        F.coalesce("inside", F.lit(False)).alias("inside"),
    )


MEMBER_MEASURES_SQL = """
WITH ms AS (
  SELECT ms.*, CASE WHEN ms.end_date IS NULL OR ms.end_date <= ms.start_date
                    THEN ms.start_date + p.duration_days ELSE ms.end_date END AS eff_end
  FROM memberships ms LEFT JOIN plan_types p ON p.plan_type_id = ms.plan_type_id),
f AS (SELECT member_id, max(eff_end) AS e FROM ms WHERE status = 'Active'
      AND start_date <= DATE '2026-06-15' AND DATE '2026-06-15' <= eff_end GROUP BY member_id),
r AS (SELECT member_id, greatest(count(*) - 1, 0) AS renewals FROM memberships
      WHERE status <> 'Cancelled' GROUP BY member_id),
b AS (SELECT member_id, count(*) AS bookings FROM bookings GROUP BY member_id),
i AS (SELECT member_id, sum(balance) AS bal, bool_or(due_on < DATE '2026-06-15') AS debt FROM invoices
      WHERE status IN ('Pending', 'Partial', 'Overdue') GROUP BY member_id),
a AS (SELECT member_id, max(entered_at) AS last_entry, bool_or(exited_at IS NULL) AS inside
      FROM access_log WHERE result = 'Allowed' GROUP BY member_id)
SELECT m.member_id, f.member_id IS NOT NULL AS in_force,
       CAST(coalesce(f.e - DATE '2026-06-15', 0) AS INTEGER) AS days_left,
       CAST(coalesce(r.renewals, 0) AS BIGINT) AS renewals, coalesce(b.bookings, 0) AS bookings,
       CAST(coalesce(i.bal, 0) AS DECIMAL(20,2)) AS open_balance, coalesce(i.debt, false) AS in_debt,
       a.last_entry, coalesce(a.inside, false) AS inside
FROM members m LEFT JOIN f USING (member_id) LEFT JOIN r USING (member_id) LEFT JOIN b USING (member_id)
LEFT JOIN i USING (member_id) LEFT JOIN a USING (member_id)
"""


def discounted_plan_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Price of every plan for every member after company (10 %) and loyalty (5 %) discounts.

    The plan catalogue is packed into one array row and exploded per member,
    so each member row fans out to the handful of plans without a join.
    """
    t = Tables.of(spark, source)
    plans = t.plan_types.agg(F.collect_list(F.struct("plan_type_id", "price")).alias("plans"))
    d = (F.when(F.col("company_id").isNotNull(), 10).otherwise(0)
         + F.when(F.coalesce(F.col("renewals"), F.lit(0)) >= 10, 5).otherwise(0))
    m = (t.members.select("member_id", "company_id").join(renewals(t), "member_id", "left")
         .select("member_id", d.alias("discount_pct")).crossJoin(plans))
    p = m.select("member_id", "discount_pct", F.explode("plans").alias("p"))
    price = F.col("p.price") * (F.lit(100) - F.col("discount_pct")) / F.lit(100)
    return p.select("member_id", F.col("p.plan_type_id").alias("plan_type_id"),
                    F.col("discount_pct").cast("int"), money(price).alias("price"))


DISCOUNTED_PLAN_PRICES_SQL = """
WITH r AS (SELECT member_id, greatest(count(*) - 1, 0) AS renewals FROM memberships
           WHERE status <> 'Cancelled' GROUP BY member_id),
d AS (SELECT m.member_id, (CASE WHEN m.company_id IS NOT NULL THEN 10 ELSE 0 END
                           + CASE WHEN coalesce(r.renewals, 0) >= 10 THEN 5 ELSE 0 END) AS d
      FROM members m LEFT JOIN r USING (member_id))
SELECT d.member_id, p.plan_type_id, CAST(d.d AS INTEGER) AS discount_pct,
       CAST(round(p.price * (100 - d.d) / 100, 2) AS DECIMAL(10,2)) AS price
FROM d CROSS JOIN plan_types p
"""


def member_directory(spark: SparkSession, source: Source, company_id: int | None = None) -> DataFrame:
    """Contact details of all members, or of those of one known company."""
    t = Tables.of(spark, source)
    companies = t.companies.select("company_id", F.col("name").alias("company_name"))
    members = t.members.select("member_id", "national_id", "first_name", "last_name", "email", "phone", "status", "company_id")
    if company_id is None:
        found = members.join(companies, "company_id", "left")
    else:
        found = members.where(F.col("company_id") == company_id).join(companies, "company_id")
    return found.select(*members.columns, "company_name")


MEMBER_DIRECTORY_SQL = """
SELECT m.member_id, m.national_id, m.first_name, m.last_name, m.email, m.phone, m.status, m.company_id, c.name AS company_name
FROM members m LEFT JOIN companies c USING (company_id)
"""
