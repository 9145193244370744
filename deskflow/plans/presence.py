"""How full the house is: people inside at once, bookings that were attended, and booked opening time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.functions.columns import once
from deskflow.operators.coverage import DAY, HOUR, SECOND, by_hour, clock_micros, covered, day_of, hours
from deskflow.sources.tables import AS_OF, Source, Tables, now_col


def _visits(t: Tables) -> DataFrame:
    """Allowed visits once each; without a valid exit they last to the end of their day."""
    rows = once(t.access_log.where(F.col("result") == "Allowed").select("access_id", "member_id", "entered_at", "exited_at"), "access_id")
    next_day = (F.unix_date(F.to_date("entered_at")).cast("long") + 1) * DAY
    left = F.when(F.col("exited_at") >= F.col("entered_at"), clock_micros("exited_at")).otherwise(next_day)
    return rows.select("member_id", clock_micros("entered_at").alias("start"), left.alias("stop"))


def peak_presence(spark: SparkSession, source: Source) -> DataFrame:
    """Most people inside at the same time on each day, and when that was reached first.

    Comings and goings are counted per quarter of an hour.  A quarter can hold
    the day's peak only if the people there when it begins and all who come
    during it are as many as were there when the fullest quarter began; only
    those quarters are then gone through moment by moment.
    """
    stays = by_hour(_visits(Tables.of(spark, source)), every=24)
    moves = (stays.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("n")))).alias("move"))
        .select("move.*").where((F.col("n") > 0) | (F.pmod("at", F.lit(DAY)) > 0))  # each day begins with nobody inside
        .withColumn("quarter", F.col("at") - F.pmod("at", F.lit(HOUR // 4))))

    day = Window.partitionBy("day")
    earlier = day.orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)
    quarters = (moves.groupBy("quarter").agg(F.sum("n").alias("change"), F.count_if(F.col("n") > 0).alias("came"))
                .withColumn("day", day_of("quarter"))
                .withColumn("there", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
                .withColumn("fullest", F.max("there").over(day))
                .where(F.col("there") + F.col("came") >= F.col("fullest")).select("quarter", "there"))

    # Quarters are few enough to broadcast: at most 96 a day, however many visits there are.
    near_peak = moves.join(F.broadcast(quarters), "quarter").groupBy("quarter", "there", "at").agg(F.sum("n").alias("n"))
    inside = F.col("there") + F.sum("n").over(Window.partitionBy("quarter").orderBy("at"))
    top = (near_peak.select("quarter", "at", inside.alias("inside"))
           .groupBy(day_of("quarter").alias("day")).agg(F.min(F.struct((-F.col("inside")).alias("less"), "at")).alias("top")))
    since = F.col("top.at") - F.unix_date("day").cast("long") * DAY
    at = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(secs=(since.cast("decimal(18,0)") / SECOND).cast("decimal(18,6)"))
    return top.select("day", (-F.col("top.less")).alias("peak"), at.alias("peak_at"))


PEAK_PRESENCE_SQL = """
WITH v AS (SELECT DISTINCT access_id, entered_at AS s, CASE WHEN exited_at >= entered_at THEN exited_at
             ELSE CAST(entered_at AS DATE) + INTERVAL 1 DAY END AS e FROM access_log WHERE result = 'Allowed'),
d AS (SELECT s, e, unnest(generate_series(date_trunc('day', s), e, INTERVAL 1 DAY)) AS day FROM v WHERE e > s),
p AS (SELECT day, greatest(s, day) AS s, least(e, day + INTERVAL 1 DAY) AS e FROM d WHERE day < e),
n AS (SELECT a.day, a.s, count(*) AS n FROM (SELECT DISTINCT day, s FROM p) a
      JOIN p b ON a.day = b.day AND b.s <= a.s AND b.e > a.s GROUP BY 1, 2)
SELECT CAST(day AS DATE) AS day, n AS peak, s AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, s) = 1
"""


def _held(t: Tables) -> DataFrame:
    """Bookings that took or take up their space."""
    return t.bookings.where(F.col("status").isin("Confirmed", "Completed") & (F.col("end_at") > F.col("start_at")))


def space_attendance(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Past bookings per space, how many of them their member attended, and for how much of the booked time."""
    t = Tables.of(spark, source)
    held = _held(t).where(F.col("end_at") <= now_col(as_of)).select(
        "booking_id", "space_id", "member_id", clock_micros("start_at").alias("start"), clock_micros("end_at").alias("stop"))
    inside = covered(_visits(t), "member_id", every=24).select("member_id", "hour", F.col("start").alias("came"), F.col("stop").alias("went"))
    both = F.least("stop", "went") - F.greatest("start", "came")
    attended = (by_hour(held, every=24).join(inside, ["member_id", "hour"]).where(both > 0)
                .groupBy("space_id", "booking_id").agg(F.sum(both).alias("time"))
                .groupBy("space_id").agg(F.count(F.lit(1)).alias("attended"), F.sum("time").alias("attended_time")))
    booked = held.groupBy("space_id").agg(F.count(F.lit(1)).alias("bookings"), F.sum(F.col("stop") - F.col("start")).alias("booked_time"))
    known = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return (t.spaces.select("space_id").join(booked, "space_id", "left").join(attended, "space_id", "left")
            .select("space_id", known("bookings").alias("bookings"), known("attended").alias("attended"),
                    hours(known("booked_time"), "decimal(20,2)").alias("booked_hours"),
                    hours(known("attended_time"), "decimal(20,2)").alias("attended_hours")))


SPACE_ATTENDANCE_SQL = """
WITH v AS (SELECT DISTINCT access_id, member_id, entered_at AS s, CASE WHEN exited_at >= entered_at THEN exited_at
             ELSE CAST(entered_at AS DATE) + INTERVAL 1 DAY END AS e FROM access_log WHERE result = 'Allowed'),
b AS (SELECT booking_id, space_id, member_id, start_at, end_at FROM bookings
      WHERE status IN ('Confirmed', 'Completed') AND end_at > start_at AND end_at <= TIMESTAMP '2026-06-15 00:00:00'),
o AS (SELECT booking_id, greatest(s, start_at) AS s, least(e, end_at) AS e FROM b JOIN v USING (member_id) WHERE s < end_at AND e > start_at),
g AS (SELECT booking_id, s, e, max(e) OVER (PARTITION BY booking_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM o),
a AS (SELECT booking_id, sum(greatest(0, epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(seen), 0)))) AS t FROM g GROUP BY 1)
SELECT space_id, count(b.booking_id) AS bookings, count(*) FILTER (WHERE a.t > 0) AS attended,
       CAST((CAST(coalesce(sum(epoch_us(end_at) - epoch_us(start_at)), 0) AS HUGEINT) + 18000000) // 36000000 / 100 AS DECIMAL(20,2)) AS booked_hours,
       CAST((CAST(coalesce(sum(a.t), 0) AS HUGEINT) + 18000000) // 36000000 / 100 AS DECIMAL(20,2)) AS attended_hours
FROM spaces LEFT JOIN b USING (space_id) LEFT JOIN a USING (booking_id) GROUP BY space_id
"""


def space_occupancy_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Opening time of each space per month, and how much of it was booked.

    Opening hours are laid out on one week; booked time is compared with the
    same day of that week, so no calendar of all spaces is built.
    """
    t = Tables.of(spark, source)
    held = _held(t)
    day_time = lambda text: sum(F.split(text, ":")[i].cast("long") * s for i, s in enumerate((3600, 60, 1))) * SECOND
    opening = t.spaces.select("space_id", F.explode("opening_hours").alias("o")).select(
        "space_id", ((F.col("o.weekday") - 1) * F.lit(DAY)).alias("day"), day_time("o.opens").alias("opens"), day_time("o.closes").alias("closes"))
    week = covered(opening.select("space_id", (F.col("day") + F.col("opens")).alias("start"), (F.col("day") + F.col("closes")).alias("stop")),
                   "space_id", every=24)

    first, last = (held.select(F.trunc(end("start_at"), "month")).scalar() for end in (F.min, F.max))
    months = F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")
    days = (spark.range(1).select(F.explode(F.sequence(first, F.last_day(last))).alias("date"))
            .groupBy(F.trunc("date", "month").alias("month"), F.dayofweek("date").alias("weekday")).agg(F.count(F.lit(1)).alias("days")))
    weekday = (F.floor(F.col("start") / DAY) + 1).cast("int").alias("weekday")
    open_time = (week.groupBy("space_id", weekday).agg(F.sum(F.col("stop") - F.col("start")).alias("time")).join(days, "weekday")
                 .select("space_id", "month", (F.col("time") * F.col("days")).alias("open")))

    booked = covered(held.select("space_id", clock_micros("start_at").alias("start"), clock_micros("end_at").alias("stop")),
                     "space_id", every=24)
    # 1970 began on a Thursday, three days before the first Sunday.
    in_week = F.pmod(F.col("hour") - 3 * DAY, F.lit(7 * DAY))
    shift = F.col("hour") - in_week
    booked = booked.select("space_id", F.trunc(day_of("hour"), "month").alias("month"), in_week.alias("hour"),
                           (F.col("start") - shift).alias("from"), (F.col("stop") - shift).alias("to"))
    both = F.least("stop", "to") - F.greatest("start", "from")
    used = booked.join(week, ["space_id", "hour"]).where(both > 0).select("space_id", "month", both.alias("used"))
    times = (open_time.unionByName(used, allowMissingColumns=True)
             .groupBy("space_id", "month").agg(F.sum("open").alias("open"), F.sum("used").alias("used")))

    known = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    twice = F.col("open") * 2
    exact = F.col("used") * 20_000 + F.col("open")
    rate = ((exact - F.pmod(exact, twice)) / twice).cast("decimal(10,0)") / 100
    return (t.spaces.select("space_id", months).join(times, ["space_id", "month"], "left")
            .select("space_id", "month", known("open").alias("open"), known("used").alias("used"))
            .select("space_id", "month", hours(F.col("open"), "decimal(10,2)").alias("open_hours"),
                    hours(F.col("used"), "decimal(10,2)").alias("booked_hours"), F.when(F.col("open") > 0, rate).cast("decimal(5,2)").alias("rate")))


SPACE_OCCUPANCY_RATE_SQL = """
WITH b AS (SELECT space_id, start_at AS s, end_at AS e FROM bookings WHERE status IN ('Confirmed', 'Completed') AND end_at > start_at),
d AS (SELECT unnest(generate_series(date_trunc('month', min(s)), date_trunc('month', max(s)) + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day FROM b),
h AS (SELECT space_id, unnest(opening_hours) AS o FROM spaces),
w AS (SELECT space_id, day, CAST(day AS DATE) + CAST(o.opens AS TIME) AS s, CAST(day AS DATE) + CAST(o.closes AS TIME) AS e
      FROM h JOIN d ON dayofweek(day) + 1 = o.weekday WHERE o.closes > o.opens),
x AS (SELECT space_id, day, s, e, max(e) OVER (PARTITION BY space_id, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM w),
y AS (SELECT space_id, day, greatest(s, coalesce(seen, s)) AS s, e FROM x WHERE seen IS NULL OR e > seen),
z AS (SELECT y.space_id, day, y.s AS w, greatest(y.s, b.s) AS s, least(y.e, b.e) AS e FROM y JOIN b ON b.space_id = y.space_id AND b.s < y.e AND b.e > y.s),
g AS (SELECT *, max(e) OVER (PARTITION BY space_id, w ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM z),
u AS (SELECT space_id, date_trunc('month', day) AS month, sum(epoch_us(e) - epoch_us(greatest(s, coalesce(seen, s)))) AS used
      FROM g WHERE seen IS NULL OR e > seen GROUP BY 1, 2),
o AS (SELECT space_id, date_trunc('month', day) AS month, sum(epoch_us(e) - epoch_us(s)) AS open FROM y GROUP BY 1, 2),
r AS (SELECT space_id, CAST(m.month AS DATE) AS month, CAST(coalesce(o.open, 0) AS HUGEINT) AS open, CAST(coalesce(u.used, 0) AS HUGEINT) AS used
      FROM spaces CROSS JOIN (SELECT DISTINCT date_trunc('month', day) AS month FROM d) m
      LEFT JOIN o USING (space_id, month) LEFT JOIN u USING (space_id, month))
SELECT space_id, month, CAST((open + 18000000) // 36000000 / 100 AS DECIMAL(10,2)) AS open_hours,
       CAST((used + 18000000) // 36000000 / 100 AS DECIMAL(10,2)) AS booked_hours,
       CASE WHEN open > 0 THEN CAST((used * 20000 + open) // (2 * open) / 100 AS DECIMAL(5,2)) END AS rate
FROM r
"""
