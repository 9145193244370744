"""Structured Streaming over the door, access, booking and payment feeds.

Every stream reads its feed with the declared schema and hands each micro-batch to
``foreachBatch``.  Results live in tables of parts (``deskflow.streaming.parts``):
a batch drops rows that were delivered before, then brings the days or groups of
keys that it touches up to date.  Nothing else is read or rewritten, late rows still
find their day, and a batch that runs twice changes nothing.

``run_*`` functions start a query; the ``*_stream`` functions run it over all that
has arrived and return the present result.  Called again with the same ``root``
they go on where they stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskflow.functions.measures import memberships_with_end
from deskflow.operators.sequencing import next_in_order
from deskflow.session import fresh_folder
from deskflow.sources.schema import struct_of
from deskflow.sources.tables import AS_OF, Source, Tables, as_of_value
from deskflow.streaming.parts import Parts, held, month_part, on_days, part_names


def read_feed(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table read as a stream of Parquet files with the declared schema.

    A table stored as a directory of part files is streamed as that
    directory; a table stored as one file is streamed from its folder with a
    file-name filter, so new files of the same name pattern are picked up.
    """
    reader = spark.readStream.schema(struct_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _start(stream: DataFrame, root: str, step, name: str) -> StreamingQuery:
    """Run ``step(batch, number)`` on every micro-batch until all that has arrived is done."""
    def run(batch: DataFrame, number: int) -> None:
        with held(batch):
            step(batch, number)

    return (stream.writeStream.queryName(name).option("checkpointLocation", f"{root}/_checkpoint")
            .foreachBatch(run).trigger(availableNow=True).start())


def _run(spark: SparkSession, start, root: str | None, prefix: str) -> str:
    root = root or fresh_folder(spark, prefix)
    q = start(root)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return root


# ---- last allowed entry per member -------------------------------------------------------------

def _member_access(spark: SparkSession, root: str) -> Parts:
    return Parts(spark, f"{root}/members", "member_id bigint, last_entered_at timestamp_ntz, entries bigint")


def run_last_access(spark: SparkSession, feed: DataFrame, root: str) -> StreamingQuery:
    rows = (feed.where((F.col("result") == "Allowed") & F.col("member_id").isNotNull())
            .select("access_id", "member_id", "entered_at"))
    seen, members = Parts(spark, f"{root}/seen", "access_id bigint, day date"), _member_access(spark, root)

    def step(batch: DataFrame, number: int) -> None:
        with held(seen.fresh(batch, "access_id", "entered_at", number)) as new:
            members.upsert(new.groupBy("member_id").agg(F.max("entered_at").alias("last_entered_at"), F.count(F.lit(1)).alias("entries")),
                           "member_id", {"last_entered_at": F.max("last_entered_at"), "entries": F.sum("entries")}, number)
            seen.write(new.select("access_id", "day", "part"), number)
    return _start(rows, root, step, "last_access")


def last_access_stream(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Latest allowed entry and entry count per member, kept up to date from the access feed."""
    root = _run(spark, lambda r: run_last_access(spark, read_feed(spark, source, "access_log"), r), root, "last-access")
    return _member_access(spark, root).read(latest=True).drop("part")


def members_with_last_access(spark: SparkSession, source: Source, root: str) -> DataFrame:
    """The members table with ``last_access_at`` as the stream in ``root`` knows it."""
    members = Tables.of(spark, source).members
    known = _member_access(spark, root).read(latest=True).select("member_id", F.col("last_entered_at").alias("_last"))
    return members.join(known, "member_id", "left").withColumn("last_access_at", F.col("_last")).select(*members.columns)


LAST_ACCESS_STREAM_SQL = """
SELECT member_id, max(entered_at) AS last_entered_at, count(DISTINCT access_id) AS entries
FROM access_log WHERE result = 'Allowed' AND member_id IS NOT NULL GROUP BY member_id
"""


# ---- running balance per invoice ---------------------------------------------------------------

def _invoice_payments(spark: SparkSession, root: str) -> Parts:
    return Parts(spark, f"{root}/invoices", "invoice_id bigint, total decimal(20,2), paid decimal(20,2)")


def run_invoice_balance(spark: SparkSession, feed: DataFrame, invoices: DataFrame, root: str) -> StreamingQuery:
    rows = feed.select("payment_id", "invoice_id", "amount", "status", "paid_at")
    seen, balances = Parts(spark, f"{root}/seen", "payment_id bigint, day date"), _invoice_payments(spark, root)
    totals = invoices.select("invoice_id", F.col("total").cast("decimal(20,2)").alias("total"))

    def step(batch: DataFrame, number: int) -> None:
        with held(seen.fresh(batch, "payment_id", "paid_at", number)) as new:
            paid = new.groupBy("invoice_id").agg(F.sum(F.when(F.col("status") == "Paid", F.col("amount")).otherwise(F.lit(0)))
                                                 .cast("decimal(20,2)").alias("paid"))
            balances.upsert(paid.join(totals, "invoice_id"), "invoice_id",
                            {"total": F.max("total"), "paid": F.sum("paid").cast("decimal(20,2)")}, number)
            seen.write(new.select("payment_id", "day", "part"), number)
    return _start(rows, root, step, "invoice_balance")


def invoice_balance_stream(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Running paid amount and balance per invoice from the payment feed (invoices read as a table)."""
    invoices = Tables(spark, source).invoices
    root = _run(spark, lambda r: run_invoice_balance(spark, read_feed(spark, source, "payments"), invoices, r), root, "invoice-balance")
    return _invoice_payments(spark, root).read(latest=True).select(
        "invoice_id", "paid", F.greatest(F.col("total") - F.col("paid"), F.lit(0)).cast("decimal(20,2)").alias("balance"))


INVOICE_BALANCE_STREAM_SQL = """
WITH p AS (SELECT invoice_id, sum(CASE WHEN status = 'Paid' THEN amount ELSE 0 END) AS paid
           FROM (SELECT DISTINCT * FROM payments) GROUP BY invoice_id)
SELECT p.invoice_id, CAST(p.paid AS DECIMAL(20,2)) AS paid,
       CAST(greatest(i.total - p.paid, 0) AS DECIMAL(20,2)) AS balance
FROM p JOIN invoices i USING (invoice_id)
"""


# ---- attendance per day ------------------------------------------------------------------------

def _attendance(spark: SparkSession, root: str) -> Parts:
    return Parts(spark, f"{root}/days", "day date, entries bigint, members bigint, rejections bigint, peak_hour int")


def _by_day(entries: DataFrame) -> DataFrame:
    allowed = F.col("result") == "Allowed"
    hourly = entries.groupBy("day", F.hour("entered_at").alias("hour")).agg(
        F.count_if(allowed).alias("n"), F.count_if(F.col("result") == "Rejected").alias("rejected"))
    days = hourly.groupBy("day").agg(
        F.sum("n").alias("entries"), F.sum("rejected").alias("rejections"),
        F.max_by(F.when(F.col("n") > 0, F.col("hour")), F.struct(F.col("n"), -F.col("hour"))).alias("peak_hour"))
    visitors = entries.where(allowed).groupBy(F.col("day").alias("_day")).agg(F.count_distinct("member_id").alias("members"))
    return days.join(visitors, F.col("day").eqNullSafe(F.col("_day")), "left").select(
        "day", "entries", F.coalesce("members", F.lit(0)).alias("members"), "rejections", "peak_hour", month_part("day").alias("part"))


def run_daily_attendance(spark: SparkSession, feed: DataFrame, root: str) -> StreamingQuery:
    rows = feed.select("access_id", "member_id", "entered_at", "result")
    entries = Parts(spark, f"{root}/entries", "access_id bigint, member_id bigint, entered_at timestamp_ntz, result string, day date")
    results = _attendance(spark, root)

    def step(batch: DataFrame, number: int) -> None:
        with held(entries.fresh(batch, "access_id", "entered_at", number)) as new:
            days = [r["day"] for r in new.select("day").distinct().collect()]
            others = results.read(part_names(days), before=number, latest=True)
            results.write(_by_day(entries.of_days(days, number).unionByName(new)).unionByName(others.where(~on_days(days))), number)
            entries.write(new, number)
    return _start(rows, root, step, "daily_attendance")


def daily_attendance_stream(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Per-day allowed entries, distinct members, rejections and peak hour, from the access feed."""
    root = _run(spark, lambda r: run_daily_attendance(spark, read_feed(spark, source, "access_log"), r), root, "daily-attendance")
    return _attendance(spark, root).read(latest=True).drop("part")


DAILY_ATTENDANCE_STREAM_SQL = """
WITH r AS (SELECT DISTINCT * FROM access_log),
h AS (SELECT CAST(entered_at AS DATE) AS day, hour(entered_at) AS hour, count(*) AS n FROM r
      WHERE result = 'Allowed' GROUP BY 1, 2),
p AS (SELECT day, arg_max(hour, n * 100 - hour) AS peak_hour FROM h GROUP BY day)
SELECT CAST(entered_at AS DATE) AS day,
       count(*) FILTER (WHERE result = 'Allowed') AS entries,
       count(DISTINCT member_id) FILTER (WHERE result = 'Allowed') AS members,
       count(*) FILTER (WHERE result = 'Rejected') AS rejections,
       CAST(any_value(p.peak_hour) AS INTEGER) AS peak_hour
FROM r LEFT JOIN p ON p.day = CAST(r.entered_at AS DATE)
GROUP BY 1
"""


# ---- door decisions ----------------------------------------------------------------------------

def decide_scans(scans: DataFrame, t: Tables) -> DataFrame:
    """Allow or reject entry scans by badge, member status and membership in force on the scan's day."""
    badges = (t.members.select("member_id", F.col("status").alias("member_status"), F.explode("badges").alias("b"))
              .select(F.col("b.code").alias("presented_code"), F.col("b.active").alias("badge_active"),
                      "member_id", "member_status"))
    s = scans.join(badges, "presented_code", "left")
    ms = memberships_with_end(t).where(F.col("status") == "Active").select(
        F.col("member_id").alias("m_member_id"), "start_date", "eff_end")
    day = F.to_date(s["scanned_at"])
    covered = s.join(ms, (s["member_id"] == ms["m_member_id"]) & (ms["start_date"] <= day) & (day <= ms["eff_end"]),
                     "left_semi").select("scan_id").withColumn("__covered", F.lit(True))
    s = s.join(covered, "scan_id", "left")
    bad_badge = F.col("member_id").isNull() | ~F.coalesce(F.col("badge_active"), F.lit(False)) | \
        (F.col("member_status") != "Active")
    reason = (F.when(bad_badge, "invalid or inactive credential")
              .when(F.col("__covered").isNull(), "no membership in force"))
    return s.select("scan_id", "presented_code", "scanned_at", "member_id", reason.isNull().alias("allowed"),
                    reason.alias("reason"))


_DECISION = "scan_id bigint, presented_code string, scanned_at timestamp_ntz, member_id bigint, allowed boolean, reason string, day date"


def run_scan_decisions(spark: SparkSession, feed: DataFrame, t: Tables, root: str) -> StreamingQuery:
    rows = feed.where(F.col("direction") == "in").select("scan_id", "presented_code", "scanned_at")
    decisions, rejections = (Parts(spark, f"{root}/{name}", _DECISION) for name in ("decisions", "rejections"))

    def step(batch: DataFrame, number: int) -> None:
        new = decisions.fresh(batch, "scan_id", "scanned_at", number)
        with held(decide_scans(new, t).withColumn("day", F.to_date("scanned_at")).withColumn("part", month_part("day"))) as decided:
            decisions.write(decided, number)
            rejections.write(decided.where(~F.col("allowed")), number)
    return _start(rows, root, step, "scan_decisions")


def scan_decisions_stream(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Entry decision for every distinct 'in' scan; rejected scans are also logged once."""
    t = Tables(spark, source)
    root = _run(spark, lambda r: run_scan_decisions(spark, read_feed(spark, source, "door_scans"), t, r), root, "scan-decisions")
    return Parts(spark, f"{root}/decisions", _DECISION).read().drop("day", "part")


SCAN_DECISIONS_STREAM_SQL = """
WITH s AS (SELECT DISTINCT scan_id, presented_code, scanned_at FROM door_scans WHERE direction = 'in'),
b AS (SELECT m.member_id, m.status, u.b.code AS code, u.b.active AS active
      FROM members m, (SELECT member_id, unnest(badges) AS b FROM members) u WHERE u.member_id = m.member_id),
ms AS (SELECT x.member_id, x.start_date, CASE WHEN x.end_date IS NULL OR x.end_date <= x.start_date
            THEN x.start_date + p.duration_days ELSE x.end_date END AS eff_end
       FROM memberships x LEFT JOIN plan_types p ON p.plan_type_id = x.plan_type_id WHERE x.status = 'Active'),
d AS (SELECT s.*, b.member_id, b.status, b.active,
        EXISTS (SELECT 1 FROM ms WHERE ms.member_id = b.member_id AND ms.start_date <= CAST(s.scanned_at AS DATE)
                AND CAST(s.scanned_at AS DATE) <= ms.eff_end) AS covered
      FROM s LEFT JOIN b ON b.code = s.presented_code),
r AS (SELECT *, CASE WHEN member_id IS NULL OR NOT coalesce(active, false) OR status <> 'Active'
                     THEN 'invalid or inactive credential' WHEN NOT covered THEN 'no membership in force' END AS reason
      FROM d)
SELECT scan_id, presented_code, scanned_at, member_id, reason IS NULL AS allowed, reason FROM r
"""


# ---- visits from paired scans ------------------------------------------------------------------

LATE_AFTER = dt.timedelta(hours=1)


def pair_visits(scans: DataFrame) -> DataFrame:
    """Visits from non-late scans, each scan id once: an 'in' is closed by the next scan of its code.

    The next scan is an 'out' (closed_by 'out') or another 'in' (a re-entry,
    closed_by 'reentry'); with no next scan the visit is still open.  An
    'out' following an 'out' closes nothing and is ignored.  The next scan
    comes from a range-partitioned ``next_in_order``, so the shared lobby
    guest code (a tenth of all scans) is spread over many tasks.
    """
    nxt = next_in_order(scans.select("scan_id", "presented_code", "direction", "scanned_at"),
                        "presented_code", ["scanned_at", "scan_id"], ["direction", "scanned_at"])
    nxt = nxt.withColumnRenamed("next_scanned_at", "next_at")
    entries = nxt.where(F.col("direction") == "in")
    closed_by = F.when(F.col("next_direction") == "out", "out").when(F.col("next_direction") == "in", "reentry")
    return entries.select(F.col("scan_id").alias("entry_scan_id"), "presented_code",
                          F.col("scanned_at").alias("entered_at"), F.col("next_at").alias("exited_at"),
                          closed_by.alias("closed_by"))


def _is_late():
    return (F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(F.col("scanned_at").cast("timestamp"))
            > int(LATE_AFTER.total_seconds() * 1_000_000))


_SCAN = "scan_id bigint, presented_code string, direction string, scanned_at timestamp_ntz"
_VISIT = ("entry_scan_id bigint, presented_code string, entered_at timestamp_ntz, exited_at timestamp_ntz, closed_by string")


def _open_scans(spark: SparkSession, root: str) -> Parts:
    """Scans that a later one can still follow; a row without id stands for none."""
    return Parts(spark, f"{root}/open", _SCAN)


def run_visit_pairing(spark: SparkSession, feed: DataFrame, root: str) -> StreamingQuery:
    """Pair scans as they arrive, in order of arrival.

    A scan that isn't late arrives within an hour, so up to an hour before the
    latest arrival all scans are known.  Visits that ended by then are written
    for good; only open visits and the scans of that last hour are kept.
    """
    seen, visits, waiting = Parts(spark, f"{root}/seen", "scan_id bigint, day date"), Parts(spark, f"{root}/visits", _VISIT), _open_scans(spark, root)
    late = Parts(spark, f"{root}/late", f"{_SCAN}, received_at timestamp_ntz")

    def step(batch: DataFrame, number: int) -> None:
        with held(seen.fresh(batch, "scan_id", "scanned_at", number)) as new:
            late.write(new.where(_is_late()).select("scan_id", "presented_code", "direction", "scanned_at", "received_at", "part"), number)
            seen.write(new.select("scan_id", "day", "part"), number)
            known = F.lit(new.agg(F.max("received_at")).first()[0]).cast("timestamp_ntz") - F.expr("interval 1 hour")
            columns = ["scan_id", "presented_code", "direction", "scanned_at"]
            kept = waiting.read(before=number, latest=True).where("scan_id is not null")
            with held(kept.select(*columns).unionByName(new.where(~_is_late()).select(*columns))) as scans:
                with held(pair_visits(scans).where(F.col("exited_at") < known)) as ended:
                    visits.write(ended.withColumn("part", month_part("entered_at")), number)
                    still = (scans.where((F.col("direction") == "in") | (F.col("scanned_at") >= known) | known.isNull())
                             .join(ended.select(F.col("entry_scan_id").alias("scan_id")), "scan_id", "left_anti"))
                    none = spark.createDataFrame([(None,) * 4], _SCAN)
                    waiting.write(still.unionByName(none).withColumn("part", F.lit("all")), number)
    return _start(feed, root, step, "visit_pairing")


def visit_pairing_stream(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Visits paired per presented code from the door feed; scans over an hour late go to a late table."""
    root = _run(spark, lambda r: run_visit_pairing(spark, read_feed(spark, source, "door_scans"), r), root, "visit-pairing")
    recent = pair_visits(_open_scans(spark, root).read(latest=True).where("scan_id is not null").drop("part"))
    return Parts(spark, f"{root}/visits", _VISIT).read().drop("part").unionByName(recent)


VISIT_PAIRING_STREAM_SQL = """
WITH s AS (SELECT DISTINCT scan_id, presented_code, direction, scanned_at FROM door_scans
           WHERE epoch_us(received_at) - epoch_us(scanned_at) <= 3600000000),
n AS (SELECT *, lead(direction) OVER w AS next_direction, lead(scanned_at) OVER w AS next_at FROM s
      WINDOW w AS (PARTITION BY presented_code ORDER BY scanned_at, scan_id))
SELECT scan_id AS entry_scan_id, presented_code, scanned_at AS entered_at, next_at AS exited_at,
       CASE WHEN next_direction = 'out' THEN 'out' WHEN next_direction = 'in' THEN 'reentry' END AS closed_by
FROM n WHERE direction = 'in'
"""


# ---- no-shows ----------------------------------------------------------------------------------

def _no_show_tables(spark: SparkSession, root: str) -> dict[str, Parts]:
    columns = {"due": "booking_id bigint, member_id bigint, day date", "came": "member_id bigint, day date",
               "no_shows": "booking_id bigint, member_id bigint, day date", "closings": "until date, batch_seen bigint"}
    return {name: Parts(spark, f"{root}/{name}", c) for name, c in columns.items()}


def run_no_shows(spark: SparkSession, bookings: DataFrame, entries: DataFrame, root: str) -> StreamingQuery:
    """Sort both feeds, read as one stream, by day: bookings that are due and members who came."""
    t = _no_show_tables(spark, root)
    rows = (bookings.where(F.col("status") == "Confirmed")
            .select("booking_id", "member_id", F.to_date("start_at").alias("day"), F.lit(True).alias("booked"))
            .unionByName(entries.where((F.col("result") == "Allowed") & F.col("member_id").isNotNull()).select(
                F.lit(None).cast("bigint").alias("booking_id"), "member_id", F.to_date("entered_at").alias("day"), F.lit(False).alias("booked"))))

    def step(batch: DataFrame, number: int) -> None:
        batch = batch.withColumn("part", month_part("day"))
        t["due"].write(batch.where("booked").select("booking_id", "member_id", "day", "part"), number)
        t["came"].write(batch.where("not booked").select("member_id", "day", "part").distinct(), number)
    return _start(rows, root, step, "no_shows")


def close_days(spark: SparkSession, root: str, as_of=AS_OF) -> None:
    """Report the no-shows of days before ``as_of`` that no earlier call has closed, or that got new bookings since.

    Reads the months in question only.  Each booking is reported once; an entry
    that arrives after its day was closed doesn't take the report back.
    """
    t = _no_show_tables(spark, root)
    today, booked = as_of_value(as_of).date(), t["due"].batches()
    last = t["closings"].read(latest=True).first()
    months = [m for m, numbers in booked.items() if m <= f"{today:%Y-%m}"
              and (last is None or m >= f"{last['until']:%Y-%m}" or numbers[-1] > last["batch_seen"])]
    number = 1 + max((n for numbers in t["closings"].batches().values() for n in numbers), default=-1)
    due = t["due"].read(months).where(F.col("day") < F.lit(today))
    t["no_shows"].write(due.join(t["came"].read(months), ["part", "day", "member_id"], "left_anti")
                        .join(t["no_shows"].read(months, before=number).select("part", "booking_id"), ["part", "booking_id"], "left_anti")
                        .select("booking_id", "member_id", "day", "part"), number)
    newest = max((n for numbers in booked.values() for n in numbers), default=-1)
    t["closings"].write(spark.createDataFrame([(today, newest, "all")], "until date, batch_seen bigint, part string"), number)


def no_show_stream(spark: SparkSession, source: str, as_of=AS_OF, root: str | None = None) -> DataFrame:
    """Confirmed bookings whose day has passed without an allowed entry by their member, from both feeds."""
    feeds = read_feed(spark, source, "bookings"), read_feed(spark, source, "access_log")
    root = _run(spark, lambda r: run_no_shows(spark, *feeds, r), root, "no-show")
    close_days(spark, root, as_of)
    return _no_show_tables(spark, root)["no_shows"].read().select("booking_id", "member_id", F.col("day").alias("booking_day"))


NO_SHOW_STREAM_SQL = """
SELECT b.booking_id, b.member_id, CAST(b.start_at AS DATE) AS booking_day FROM bookings b
WHERE b.status = 'Confirmed' AND CAST(b.start_at AS DATE) < DATE '2026-06-15'
  AND NOT EXISTS (SELECT 1 FROM access_log a WHERE a.member_id = b.member_id AND a.result = 'Allowed'
                  AND CAST(a.entered_at AS DATE) = CAST(b.start_at AS DATE))
"""
