"""Batch admission of booking requests from the member app.

Each 'book' request is accepted or rejected in arrival order.  The first
failing check names the reason: unknown member, unknown space, invalid
range (end not after start, or a bound missing), debt, not available (space not Available, overlaps a live booking,
or overlaps an earlier accepted request of the batch), closed (start or end
outside the opening hours), over capacity.

Only "overlaps an earlier accepted request" depends on other requests.  All
other checks are joins that give one flag per request.  The candidates that
pass them are grouped into clusters of transitively overlapping intervals
per space (requests in different clusters cannot conflict); each cluster is
then admitted greedily in arrival order by ``applyInPandas``, so Python
sees one small cluster at a time.  Clusters of one request are accepted
without leaving the JVM.
"""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import minutes_between, minutes_to_hours, money, time_of_day, weekday
from deskflow.functions.measures import debtors
from deskflow.operators.intervals import _live, _prefixed, interval_clusters, overlap_join
from deskflow.sinks import write_table
from deskflow.sources.tables import AS_OF, Source, Tables


def _greedy(pdf: pd.DataFrame) -> pd.DataFrame:
    """Accept requests of one cluster in arrival order unless they overlap an already accepted one.

    Accepted requests don't overlap, so a new one can only clash with those next to it.
    """
    pdf = pdf.sort_values(["requested_at", "request_id"])
    starts: list[int] = []
    ends: list[int] = []
    accepted = []
    for start, end in zip(pdf["start"].astype("int64").tolist(), pdf["end"].astype("int64").tolist()):
        at = bisect_left(starts, start)
        ok = (at == 0 or ends[at - 1] <= start) and (at == len(starts) or starts[at] >= end)
        if ok:
            starts.insert(at, start)
            ends.insert(at, end)
        accepted.append(ok)
    return pd.DataFrame({"request_id": pdf["request_id"].to_numpy(), "accepted": accepted})


def _open_at(ts: str):
    wd, tod = weekday(ts), time_of_day(ts)
    hit = F.exists(F.col("opening_hours"), lambda h: (h["weekday"] == wd) & (h["opens"] <= tod) & (tod <= h["closes"]))
    return F.coalesce(hit, F.lit(False))


def admit_booking_requests(spark: SparkSession, source: Source, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Accept or reject every 'book' request in arrival order; accepted ones become Pending bookings."""
    t = Tables.of(spark, source)
    req = (t.app_requests.where(F.col("kind") == "book")
           .select("request_id", "member_id", "space_id", "start_at", "end_at", "attendees", "requested_at")
           .dropDuplicates(["request_id"]))
    probe = req.select(F.col("request_id").alias("l_request_id"), F.col("space_id").alias("l_space_id"),
                       F.col("start_at").alias("l_start"), F.col("end_at").alias("l_end"))
    busy = overlap_join(probe, _prefixed(_live(t), "r"), "space_id").select(
        F.col("l_request_id").alias("request_id")).distinct().withColumn("__busy", F.lit(True))
    members = t.members.select("member_id", F.lit(True).alias("__member"))
    spaces = t.spaces.select("space_id", F.col("status").alias("space_status"), "capacity", "hourly_rate",
                             "opening_hours", F.lit(True).alias("__space"))
    debt = debtors(t, as_of).withColumn("__debt", F.lit(True))
    r = (req.join(members, "member_id", "left").join(spaces, "space_id", "left").join(debt, "member_id", "left")
         .join(busy, "request_id", "left"))
    pre = (F.when(F.col("__member").isNull(), "unknown member")
           .when(F.col("__space").isNull(), "unknown space")
           .when(F.col("start_at").isNull() | F.col("end_at").isNull() | (F.col("end_at") <= F.col("start_at")),
                 "invalid range")
           .when(F.col("__debt").isNotNull(), "debt")
           .when((F.col("space_status") != "Available") | F.col("__busy").isNotNull(), "not available"))
    later = F.when(~(_open_at("start_at") & _open_at("end_at")), "closed").when(
        F.col("attendees") > F.col("capacity"), "over capacity")
    # One row per request, read by three branches below: materialise it once instead of
    # re-running the joins (and the overlap join against all live bookings) per branch.
    r = r.select("request_id", "space_id", "start_at", "end_at", "requested_at", "hourly_rate",
                 pre.alias("pre"), later.alias("later")).checkpoint(eager=True)
    candidates = r.where(F.col("pre").isNull() & F.col("later").isNull())

    clustered = interval_clusters(
        candidates.select("request_id", "space_id", "requested_at", F.col("start_at").alias("start"),
                          F.col("end_at").alias("end")), "space_id", "start", "end", "request_id")
    singles = clustered.where(F.col("cluster_size") == 1).select("request_id", F.lit(True).alias("accepted"))
    contested = (clustered.where(F.col("cluster_size") > 1)
                 .select("space_id", "cluster_id", "request_id", "requested_at", "start", "end")
                 .groupBy("space_id", "cluster_id")
                 .applyInPandas(_greedy, schema="request_id long, accepted boolean"))
    decided = singles.unionByName(contested)
    won = (candidates.join(decided.where("accepted"), "request_id")
           .select("request_id", "space_id", "start_at", "end_at", "requested_at")).checkpoint(eager=True)

    # Requests that fail only on hours or capacity still report 'not available' when an earlier
    # accepted request already holds an overlapping slot.
    failing_late = r.where(F.col("pre").isNull() & F.col("later").isNotNull())
    blocked = overlap_join(
        failing_late.select(F.col("request_id").alias("l_request_id"), F.col("space_id").alias("l_space_id"),
                            F.col("start_at").alias("l_start"), F.col("end_at").alias("l_end"),
                            F.col("requested_at").alias("l_at")),
        won.select(F.col("request_id").alias("r_request_id"), F.col("space_id").alias("r_space_id"),
                   F.col("start_at").alias("r_start"), F.col("end_at").alias("r_end"),
                   F.col("requested_at").alias("r_at")),
        "space_id",
        extra=F.struct(F.col("r_at"), F.col("r_request_id")) < F.struct(F.col("l_at"), F.col("l_request_id")),
    ).select(F.col("l_request_id").alias("request_id")).distinct().withColumn("__blocked", F.lit(True))

    top = t.bookings.select(F.coalesce(F.max("booking_id"), F.lit(0))).scalar()
    r = r.join(decided, "request_id", "left").join(blocked, "request_id", "left")
    accepted = F.coalesce(F.col("accepted"), F.lit(False))
    reason = (F.when(F.col("pre").isNotNull(), F.col("pre"))
              .when(F.col("__blocked").isNotNull(), "not available")
              .when(F.col("later").isNotNull(), F.col("later"))
              .when(~accepted, "not available"))
    amount = money(F.col("hourly_rate") * minutes_to_hours(minutes_between("start_at", "end_at")))
    report = r.select(
        "request_id", accepted.alias("accepted"), reason.alias("reason"),
        F.when(accepted, F.lit("Pending")).alias("status"),
        F.when(accepted, amount).cast("decimal(10,2)").alias("amount"),
        F.when(accepted, top + F.col("request_id")).cast("bigint").alias("booking_id"))
    if out:
        rows = report.where("accepted").join(
            req.select("request_id", "member_id", "space_id", "start_at", "end_at", "attendees", "requested_at"),
            "request_id")
        new = rows.select("booking_id", "member_id", "space_id", "start_at", "end_at", "attendees", "status",
                          "amount", F.col("requested_at").alias("created_at"),
                          F.lit(None).cast("string").alias("cancel_reason"))
        write_table(t.bookings.unionByName(new), out, "bookings")
        write_table(report.where(~F.col("accepted")).select("request_id", "reason"), out, "rejected_book_requests")
    return report
