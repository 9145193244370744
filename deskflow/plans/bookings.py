"""Booking, space and service-order reports.

Bookings are the second-largest fact table.  Counts and sums are computed
per space or member first (partial aggregation before the shuffle) and the
names are joined afterwards.  Shares of the whole use a scalar subquery for
the grand total, so no window collects all rows into one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import (
    days_before, hours_between, minutes_between, minutes_to_hours, money, months_before, percent,
    time_of_day, weekday, weekday_name,
)
from deskflow.sources.tables import AS_OF, Source, Tables, as_of_value


def _names(t: Tables) -> DataFrame:
    return t.members.select("member_id", "first_name", "last_name")


def _spaces(t: Tables) -> DataFrame:
    return t.spaces.select("space_id", F.col("name").alias("space_name"))


def _top(df: DataFrame, count_col: str, key: str, n: int) -> DataFrame:
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)


def _with_member_and_space(b: DataFrame, t: Tables) -> DataFrame:
    return b.join(_names(t), "member_id").join(_spaces(t), "space_id")


def bookings_today(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Pending and Confirmed bookings starting on the business day, with member and space names."""
    t = Tables.of(spark, source)
    day = as_of_value(as_of).date()
    start = F.lit(dt.datetime(day.year, day.month, day.day).isoformat(sep=" ")).cast("timestamp_ntz")
    end = F.lit((dt.datetime(day.year, day.month, day.day) + dt.timedelta(days=1)).isoformat(sep=" ")) \
        .cast("timestamp_ntz")
    b = t.bookings.where(F.col("status").isin("Pending", "Confirmed") & (F.col("start_at") >= start)
                         & (F.col("start_at") < end))
    return _with_member_and_space(b, t).select(
        "booking_id", "first_name", "last_name", "space_name", "start_at", "end_at")


BOOKINGS_TODAY_SQL = """
SELECT b.booking_id, m.first_name, m.last_name, s.name AS space_name, b.start_at, b.end_at
FROM bookings b JOIN members m ON m.member_id = b.member_id JOIN spaces s ON s.space_id = b.space_id
WHERE b.status IN ('Pending', 'Confirmed') AND CAST(b.start_at AS DATE) = DATE '2026-06-15'
"""


def recently_cancelled_bookings(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Cancelled bookings created since one calendar month before the business time."""
    t = Tables.of(spark, source)
    b = t.bookings.where((F.col("status") == "Cancelled") & (F.col("created_at") >= months_before(as_of, 1)))
    return _with_member_and_space(b, t).select(
        "booking_id", "first_name", "last_name", "space_name", "created_at", "cancel_reason")


RECENTLY_CANCELLED_BOOKINGS_SQL = """
SELECT b.booking_id, m.first_name, m.last_name, s.name AS space_name, b.created_at, b.cancel_reason
FROM bookings b JOIN members m ON m.member_id = b.member_id JOIN spaces s ON s.space_id = b.space_id
WHERE b.status = 'Cancelled' AND b.created_at >= TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 1 MONTH
"""


def meeting_room_morning_bookings(spark: SparkSession, source: Source, from_hour: int = 9,
                                  to_hour: int = 10) -> DataFrame:
    """Meeting-room bookings starting in the hours from_hour..to_hour inclusive."""
    t = Tables.of(spark, source)
    rooms = t.spaces.where(F.col("space_type") == "Meeting room").select("space_id", F.col("name").alias("space_name"))
    b = t.bookings.where(F.hour("start_at").between(from_hour, to_hour))
    return (b.join(rooms, "space_id").join(_names(t), "member_id")
            .select("booking_id", "first_name", "last_name", "space_name", "start_at"))


MEETING_ROOM_MORNING_BOOKINGS_SQL = """
SELECT b.booking_id, m.first_name, m.last_name, s.name AS space_name, b.start_at
FROM bookings b JOIN spaces s ON s.space_id = b.space_id JOIN members m ON m.member_id = b.member_id
WHERE s.space_type = 'Meeting room' AND hour(b.start_at) BETWEEN 9 AND 10
"""


def bookings_per_space_type(spark: SparkSession, source: Source) -> DataFrame:
    """Bookings per space type; types without bookings show 0."""
    t = Tables.of(spark, source)
    per_space = t.bookings.groupBy("space_id").agg(F.count(F.lit(1)).alias("n"))
    joined = t.spaces.select("space_id", "space_type").join(per_space, "space_id", "left")
    return joined.groupBy("space_type").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("bookings"))


BOOKINGS_PER_SPACE_TYPE_SQL = """
SELECT s.space_type, count(b.booking_id) AS bookings
FROM spaces s LEFT JOIN bookings b ON b.space_id = s.space_id GROUP BY s.space_type
"""


def _space_counts_since(t: Tables, since) -> DataFrame:
    per_space = (t.bookings.where(F.col("start_at") >= since)
                 .groupBy("space_id").agg(F.count(F.lit(1)).alias("bookings")))
    return per_space.join(_spaces(t), "space_id").select("space_id", "space_name", "bookings")


def top_space_last_month(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """The space with most bookings started since one calendar month before the business time."""
    t = Tables.of(spark, source)
    return _top(_space_counts_since(t, months_before(as_of, 1)), "bookings", "space_id", 1)


TOP_SPACE_LAST_MONTH_SQL = """
SELECT s.space_id, s.name AS space_name, count(*) AS bookings
FROM bookings b JOIN spaces s ON s.space_id = b.space_id
WHERE b.start_at >= TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 1 MONTH
GROUP BY s.space_id, s.name ORDER BY bookings DESC, s.space_id LIMIT 1
"""


def top_spaces_quarter(spark: SparkSession, source: Source, as_of=AS_OF, n: int = 3) -> DataFrame:
    """The n spaces with most bookings started since three calendar months before the business time."""
    t = Tables.of(spark, source)
    return _top(_space_counts_since(t, months_before(as_of, 3)), "bookings", "space_id", n)


TOP_SPACES_QUARTER_SQL = """
SELECT s.space_id, s.name AS space_name, count(*) AS bookings
FROM bookings b JOIN spaces s ON s.space_id = b.space_id
WHERE b.start_at >= TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 3 MONTH
GROUP BY s.space_id, s.name ORDER BY bookings DESC, s.space_id LIMIT 3
"""


def top_private_office_bookers(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """The n members with most bookings of private offices."""
    t = Tables.of(spark, source)
    offices = t.spaces.where(F.col("space_type") == "Private office").select("space_id")
    counts = (t.bookings.join(offices, "space_id", "left_semi")
              .groupBy("member_id").agg(F.count(F.lit(1)).alias("bookings")))
    named = counts.join(_names(t), "member_id")
    return _top(named, "bookings", "member_id", n).select("member_id", "first_name", "last_name", "bookings")


TOP_PRIVATE_OFFICE_BOOKERS_SQL = """
SELECT m.member_id, m.first_name, m.last_name, count(*) AS bookings
FROM bookings b JOIN spaces s ON s.space_id = b.space_id JOIN members m ON m.member_id = b.member_id
WHERE s.space_type = 'Private office'
GROUP BY m.member_id, m.first_name, m.last_name ORDER BY bookings DESC, m.member_id LIMIT 10
"""


def idle_spaces_last_week(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Spaces with no booking starting in the last seven days or later."""
    t = Tables.of(spark, source)
    busy = t.bookings.where(F.col("start_at") >= days_before(as_of, 7)).select("space_id")
    return (t.spaces.select("space_id", F.col("name").alias("space_name"), "space_type")
            .join(busy, "space_id", "left_anti"))


IDLE_SPACES_LAST_WEEK_SQL = """
SELECT s.space_id, s.name AS space_name, s.space_type FROM spaces s
WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.space_id = s.space_id
                  AND b.start_at >= TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 7 DAY)
"""


def space_hours_last_month(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Per space: count and hours of Confirmed/Completed bookings started in the last month."""
    t = Tables.of(spark, source)
    b = t.bookings.where(F.col("status").isin("Confirmed", "Completed")
                         & (F.col("start_at") >= months_before(as_of, 1)))
    per_space = b.groupBy("space_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.sum(minutes_between("start_at", "end_at")).alias("minutes"))
    return (_spaces(t).join(per_space, "space_id", "left")
            .select("space_id", "space_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("bookings"),
                    minutes_to_hours(F.col("minutes"), 1).cast("decimal(20,1)").alias("hours")))


SPACE_HOURS_LAST_MONTH_SQL = """
SELECT s.space_id, s.name AS space_name, count(b.booking_id) AS bookings,
  CAST(round(CAST(sum((epoch_us(b.end_at) - epoch_us(b.start_at)) // 60000000) AS DECIMAL(20,0)) / 60, 1)
       AS DECIMAL(20,1)) AS hours
FROM spaces s LEFT JOIN bookings b ON b.space_id = s.space_id
  AND b.status IN ('Confirmed', 'Completed')
  AND b.start_at >= TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 1 MONTH
GROUP BY s.space_id, s.name
"""


def long_bookings(spark: SparkSession, source: Source, h: int = 8) -> DataFrame:
    """Bookings lasting more than ``h`` whole hours (8 h 59 min counts as 8)."""
    t = Tables.of(spark, source)
    b = t.bookings.withColumn("hours", hours_between("start_at", "end_at")).where(F.col("hours") > h)
    return _with_member_and_space(b, t).select(
        "booking_id", "first_name", "last_name", "space_name", F.col("hours").cast("bigint"))


LONG_BOOKINGS_SQL = """
SELECT b.booking_id, m.first_name, m.last_name, s.name AS space_name,
       (epoch_us(b.end_at) - epoch_us(b.start_at)) // 3600000000 AS hours
FROM bookings b JOIN members m ON m.member_id = b.member_id JOIN spaces s ON s.space_id = b.space_id
WHERE (epoch_us(b.end_at) - epoch_us(b.start_at)) // 3600000000 > 8
"""


def members_many_bookings(spark: SparkSession, source: Source, min: int = 20) -> DataFrame:
    """Members with more than ``min`` bookings of any status."""
    t = Tables.of(spark, source)
    counts = t.bookings.groupBy("member_id").agg(F.count(F.lit(1)).alias("bookings"))
    return (counts.where(F.col("bookings") > min).join(_names(t), "member_id")
            .select("member_id", "first_name", "last_name", "bookings"))


MEMBERS_MANY_BOOKINGS_SQL = """
SELECT m.member_id, m.first_name, m.last_name, count(*) AS bookings
FROM bookings b JOIN members m ON m.member_id = b.member_id
GROUP BY m.member_id, m.first_name, m.last_name HAVING count(*) > 20
"""


def company_bookings_large(spark: SparkSession, source: Source, min: int = 10) -> DataFrame:
    """Companies whose members made more than ``min`` bookings."""
    t = Tables.of(spark, source)
    per_member = t.bookings.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    per_company = (per_member.join(t.members.select("member_id", "company_id"), "member_id")
                   .groupBy("company_id").agg(F.sum("n").alias("bookings")))
    return (per_company.where(F.col("bookings") > min)
            .join(t.companies.select("company_id", F.col("name").alias("company_name")), "company_id")
            .select("company_id", "company_name", F.col("bookings").cast("bigint")))


COMPANY_BOOKINGS_LARGE_SQL = """
SELECT c.company_id, c.name AS company_name, count(*) AS bookings
FROM bookings b JOIN members m ON m.member_id = b.member_id JOIN companies c ON c.company_id = m.company_id
GROUP BY c.company_id, c.name HAVING count(*) > 10
"""


def weekend_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Bookings starting on Saturday or Sunday, with the English day name."""
    t = Tables.of(spark, source)
    b = t.bookings.where(weekday("start_at").isin(1, 7))
    return _with_member_and_space(b, t).select(
        "booking_id", "first_name", "last_name", "space_name", "start_at", weekday_name("start_at").alias("day_name"))


WEEKEND_BOOKINGS_SQL = """
SELECT b.booking_id, m.first_name, m.last_name, s.name AS space_name, b.start_at, dayname(b.start_at) AS day_name
FROM bookings b JOIN members m ON m.member_id = b.member_id JOIN spaces s ON s.space_id = b.space_id
WHERE dayofweek(b.start_at) IN (0, 6)
"""


def space_type_share(spark: SparkSession, source: Source) -> DataFrame:
    """Bookings per space type and their share of all booking rows in percent."""
    t = Tables.of(spark, source)
    total = t.bookings.select(F.count(F.lit(1))).scalar()
    per_type = bookings_per_space_type(spark, t)
    return per_type.select("space_type", "bookings", percent(F.col("bookings"), total).alias("pct"))


SPACE_TYPE_SHARE_SQL = """
SELECT s.space_type, count(b.booking_id) AS bookings,
       CAST(round(CAST(count(b.booking_id) AS DECIMAL(20,0)) * 100
                  / NULLIF((SELECT count(*) FROM bookings), 0), 2) AS DECIMAL(10,2)) AS pct
FROM spaces s LEFT JOIN bookings b ON b.space_id = s.space_id GROUP BY s.space_type
"""


def avg_duration_by_space_type(spark: SparkSession, source: Source) -> DataFrame:
    """Mean booking length in hours (whole minutes / 60) per space type."""
    t = Tables.of(spark, source)
    hours = minutes_between("start_at", "end_at").cast("decimal(20,0)") / F.lit(60)
    b = t.bookings.join(t.spaces.select("space_id", "space_type"), "space_id")
    return b.groupBy("space_type").agg(F.round(F.avg(hours), 2).cast("decimal(10,2)").alias("avg_hours"))


AVG_DURATION_BY_SPACE_TYPE_SQL = """
SELECT s.space_type,
  CAST(round(avg(CAST((epoch_us(b.end_at) - epoch_us(b.start_at)) // 60000000 AS DECIMAL(20,0)) / 60), 2)
       AS DECIMAL(10,2)) AS avg_hours
FROM bookings b JOIN spaces s ON s.space_id = b.space_id GROUP BY s.space_type
"""


def bookings_with_services(spark: SparkSession, source: Source) -> DataFrame:
    """Each booking (with existing member and space) and the names of services ordered for it."""
    t = Tables.of(spark, source)
    orders = (t.service_orders.where(F.col("booking_id").isNotNull())
              .select("booking_id", "service_name").distinct())
    b = _with_member_and_space(t.bookings.select("booking_id", "member_id", "space_id"), t)
    return orders.join(b, "booking_id").select("booking_id", "first_name", "last_name", "space_name", "service_name")


BOOKINGS_WITH_SERVICES_SQL = """
SELECT DISTINCT b.booking_id, m.first_name, m.last_name, s.name AS space_name, o.service_name
FROM service_orders o JOIN bookings b ON b.booking_id = o.booking_id
JOIN members m ON m.member_id = b.member_id JOIN spaces s ON s.space_id = b.space_id
"""


def event_hall_members_half_year(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Members who booked an event hall starting since six calendar months before the business time."""
    t = Tables.of(spark, source)
    halls = t.spaces.where(F.col("space_type") == "Event hall").select("space_id")
    b = t.bookings.where(F.col("start_at") >= months_before(as_of, 6)).join(halls, "space_id", "left_semi")
    return _names(t).join(b.select("member_id"), "member_id", "left_semi")


EVENT_HALL_MEMBERS_HALF_YEAR_SQL = """
SELECT m.member_id, m.first_name, m.last_name FROM members m
WHERE EXISTS (SELECT 1 FROM bookings b JOIN spaces s ON s.space_id = b.space_id
              WHERE b.member_id = m.member_id AND s.space_type = 'Event hall'
                AND b.start_at >= TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 6 MONTH)
"""


def no_show_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Bookings marked No show, with member and space."""
    t = Tables.of(spark, source)
    b = t.bookings.where(F.col("status") == "No show")
    return _with_member_and_space(b, t).select("booking_id", "first_name", "last_name", "space_name", "start_at")


NO_SHOW_BOOKINGS_SQL = """
SELECT b.booking_id, m.first_name, m.last_name, s.name AS space_name, b.start_at
FROM bookings b JOIN members m ON m.member_id = b.member_id JOIN spaces s ON s.space_id = b.space_id
WHERE b.status = 'No show'
"""


def busiest_spaces(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """The n spaces with most Confirmed or Completed bookings."""
    t = Tables.of(spark, source)
    counts = (t.bookings.where(F.col("status").isin("Confirmed", "Completed"))
              .groupBy("space_id").agg(F.count_distinct("booking_id").alias("bookings")))
    named = counts.join(_spaces(t), "space_id")
    return _top(named, "bookings", "space_id", n).select("space_id", "space_name", "bookings")


BUSIEST_SPACES_SQL = """
SELECT s.space_id, s.name AS space_name, count(DISTINCT b.booking_id) AS bookings
FROM bookings b JOIN spaces s ON s.space_id = b.space_id
WHERE b.status IN ('Confirmed', 'Completed')
GROUP BY s.space_id, s.name ORDER BY bookings DESC, s.space_id LIMIT 10
"""


def booking_share_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Bookings per calendar month of start and their share of all bookings."""
    t = Tables.of(spark, source)
    total = t.bookings.select(F.count(F.lit(1))).scalar()
    per_month = t.bookings.groupBy(F.year("start_at").alias("year"), F.month("start_at").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"))
    return per_month.select("year", "month", "bookings", percent(F.col("bookings"), total).alias("pct"))


BOOKING_SHARE_BY_MONTH_SQL = """
SELECT CAST(year(start_at) AS INTEGER) AS year, CAST(month(start_at) AS INTEGER) AS month, count(*) AS bookings,
       CAST(round(CAST(count(*) AS DECIMAL(20,0)) * 100 / (SELECT count(*) FROM bookings), 2)
            AS DECIMAL(10,2)) AS pct
FROM bookings GROUP BY 1, 2
"""


def members_above_average_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Members whose total booked hours (1 decimal) exceed the mean per booking member id."""
    t = Tables.of(spark, source)
    per_member = t.bookings.groupBy("member_id").agg(
        (F.sum(minutes_between("start_at", "end_at")).cast("decimal(20,0)") / F.lit(60)).alias("hours_raw"))
    avg = per_member.select(F.avg("hours_raw")).scalar()
    return (per_member.join(t.members.select("member_id", "first_name"), "member_id")
            .select("member_id", "first_name", F.round("hours_raw", 1).cast("decimal(20,1)").alias("hours"))
            .where(F.col("hours") > avg))


MEMBERS_ABOVE_AVERAGE_HOURS_SQL = """
WITH h AS (SELECT member_id,
             CAST(sum((epoch_us(end_at) - epoch_us(start_at)) // 60000000) AS DECIMAL(20,0)) / 60 AS hours_raw
           FROM bookings GROUP BY member_id)
SELECT m.member_id, m.first_name, CAST(round(h.hours_raw, 1) AS DECIMAL(20,1)) AS hours
FROM h JOIN members m ON m.member_id = h.member_id
WHERE round(h.hours_raw, 1) > (SELECT avg(hours_raw) FROM h)
"""


def over_capacity_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Bookings whose attendee count exceeds the capacity of the booked space."""
    t = Tables.of(spark, source)
    spaces = t.spaces.select("space_id", F.col("name").alias("space_name"), "capacity")
    b = t.bookings.join(spaces, "space_id").where(F.col("attendees") > F.col("capacity"))
    return b.join(_names(t), "member_id", "left").select(
        "booking_id", "member_id", "space_id", "space_name", "attendees", "capacity",
        (F.col("attendees") - F.col("capacity")).alias("excess"), "first_name", "last_name")


OVER_CAPACITY_BOOKINGS_SQL = """
SELECT b.booking_id, b.member_id, b.space_id, s.name AS space_name, b.attendees, s.capacity,
       b.attendees - s.capacity AS excess, m.first_name, m.last_name
FROM bookings b JOIN spaces s ON s.space_id = b.space_id LEFT JOIN members m ON m.member_id = b.member_id
WHERE b.attendees > s.capacity
"""


def booking_hours_and_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Per booking: billable hours, list cost at the space's rate, and whether start and end are within opening hours.

    The opening-hours check is a higher-order ``exists`` over the space's
    own list, evaluated in the JVM; no explode and no extra join.
    """
    t = Tables.of(spark, source)
    spaces = t.spaces.select("space_id", "hourly_rate", "opening_hours")
    b = t.bookings.select("booking_id", "space_id", "start_at", "end_at").join(spaces, "space_id", "left")
    minutes = minutes_between("start_at", "end_at")
    hours = F.when(F.col("end_at") <= F.col("start_at"), F.lit(0)).otherwise(minutes_to_hours(minutes))

    def open_at(ts: str):
        wd, tod = weekday(ts), time_of_day(ts)
        hit = F.exists(F.col("opening_hours"),
                       lambda h: (h["weekday"] == wd) & (h["opens"] <= tod) & (tod <= h["closes"]))
        return F.coalesce(hit, F.lit(False))

    b = b.withColumn("hours", hours.cast("decimal(10,2)"))
    cost = F.coalesce(money(F.col("hourly_rate") * F.col("hours"), 12), F.lit(0).cast("decimal(12,2)"))
    return b.select("booking_id", "hours", cost.alias("cost"), open_at("start_at").alias("start_open"),
                    open_at("end_at").alias("end_open"))


BOOKING_HOURS_AND_COST_SQL = """
WITH oh AS (SELECT space_id, unnest(opening_hours) AS h FROM spaces),
b AS (SELECT b.booking_id, b.space_id, b.start_at, b.end_at, s.hourly_rate,
        CASE WHEN b.end_at <= b.start_at THEN 0 ELSE round(CAST((epoch_us(b.end_at) - epoch_us(b.start_at))
             // 60000000 AS DECIMAL(20,0)) / 60, 2) END AS hours
      FROM bookings b LEFT JOIN spaces s ON s.space_id = b.space_id)
SELECT b.booking_id, CAST(b.hours AS DECIMAL(10,2)) AS hours,
  CAST(coalesce(round(b.hourly_rate * CAST(b.hours AS DECIMAL(10,2)), 2), 0) AS DECIMAL(12,2)) AS cost,
  EXISTS (SELECT 1 FROM oh WHERE oh.space_id = b.space_id AND oh.h.weekday = dayofweek(b.start_at) + 1
          AND oh.h.opens <= strftime(b.start_at, '%H:%M:%S') AND strftime(b.start_at, '%H:%M:%S') <= oh.h.closes)
    AS start_open,
  EXISTS (SELECT 1 FROM oh WHERE oh.space_id = b.space_id AND oh.h.weekday = dayofweek(b.end_at) + 1
          AND oh.h.opens <= strftime(b.end_at, '%H:%M:%S') AND strftime(b.end_at, '%H:%M:%S') <= oh.h.closes)
    AS end_open
FROM b
"""


def repeat_service_orders(spark: SparkSession, source: Source, min: int = 1) -> DataFrame:
    """Members who ordered the same service more than ``min`` times."""
    t = Tables.of(spark, source)
    counts = (t.service_orders.groupBy("member_id", "service_id")
              .agg(F.count(F.lit(1)).alias("orders"), F.min("service_name").alias("service_name")))
    return (counts.where(F.col("orders") > min).join(_names(t), "member_id")
            .select("member_id", "first_name", "last_name", "service_id", "service_name", "orders"))


REPEAT_SERVICE_ORDERS_SQL = """
SELECT m.member_id, m.first_name, m.last_name, o.service_id, min(o.service_name) AS service_name, count(*) AS orders
FROM service_orders o JOIN members m ON m.member_id = o.member_id
GROUP BY m.member_id, m.first_name, m.last_name, o.service_id HAVING count(*) > 1
"""


def top_service_buyers(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """The n members with most service orders."""
    t = Tables.of(spark, source)
    counts = t.service_orders.groupBy("member_id").agg(F.count(F.lit(1)).alias("orders"))
    named = counts.join(_names(t), "member_id")
    return _top(named, "orders", "member_id", n).select("member_id", "first_name", "last_name", "orders")


TOP_SERVICE_BUYERS_SQL = """
SELECT m.member_id, m.first_name, m.last_name, count(*) AS orders
FROM service_orders o JOIN members m ON m.member_id = o.member_id
GROUP BY m.member_id, m.first_name, m.last_name ORDER BY orders DESC, m.member_id LIMIT 5
"""


def service_income(spark: SparkSession, source: Source) -> DataFrame:
    """Total stored subtotal of service orders that are not blocked."""
    t = Tables.of(spark, source)
    return t.service_orders.where(F.col("status") != "Blocked").agg(
        F.coalesce(F.sum("subtotal"), F.lit(0)).cast("decimal(20,2)").alias("income"))


SERVICE_INCOME_SQL = """
SELECT CAST(coalesce(sum(subtotal), 0) AS DECIMAL(20,2)) AS income FROM service_orders WHERE status <> 'Blocked'
"""


def available_spaces(spark: SparkSession, source: Source) -> DataFrame:
    """Spaces open for booking, with type and capacity."""
    return Tables.of(spark, source).spaces.where(F.col("status") == "Available").select(
        "space_id", "code", "name", "space_type", "capacity")


AVAILABLE_SPACES_SQL = "SELECT space_id, code, name, space_type, capacity FROM spaces WHERE status = 'Available'"


def member_bookings_by_status(spark: SparkSession, source: Source, status: str | None = None) -> DataFrame:
    """Number of bookings per member and status, of one status if it is given."""
    bookings = Tables.of(spark, source).bookings
    if status:
        bookings = bookings.where(F.col("status") == status)
    return bookings.groupBy("member_id", "status").agg(F.count(F.lit(1)).alias("bookings"))


MEMBER_BOOKINGS_BY_STATUS_SQL = "SELECT member_id, status, count(*) AS bookings FROM bookings GROUP BY ALL"
