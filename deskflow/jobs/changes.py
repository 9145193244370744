"""Changes between two snapshots of the tables: audit rows and invoice-driven state changes.

The source system reacted to each row update with triggers.  Here the same
reactions are derived from the difference between a snapshot before and
after a batch of jobs: one key join per table, so the work is linear in the
tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.sinks import write_table
from deskflow.sources.tables import AS_OF, Source, Tables


def _diff(before: DataFrame, after: DataFrame, key: str, col: str) -> DataFrame:
    """Rows in both snapshots whose ``col`` differs."""
    b = before.select(key, F.col(col).cast("string").alias("old_value"), F.col("member_id").alias("b_member"))
    a = after.select(key, F.col(col).cast("string").alias("new_value"), F.col("member_id").alias("a_member"))
    d = b.join(a, key).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return d.select(F.col(key).alias("row_id"), "old_value", "new_value",
                    F.coalesce("a_member", "b_member").alias("member_id"))


def audit_rows(before: Tables, after: Tables) -> DataFrame:
    """Audit rows: plan changes, booking cancellations, cancelled payments, exit notices."""
    plans = _diff(before.memberships, after.memberships, "membership_id", "plan_type_id").where(
        F.col("old_value").isNotNull() & F.col("new_value").isNotNull())
    # A task holds its share of the cancelled bookings, and of the visits that were open, and looks the other snapshot's rows
    # up in it, so it neither groups nor sorts whole tables.
    cancelled = after.bookings.where(F.col("status") == "Cancelled").hint("shuffle_hash")
    bookings = _diff(before.bookings, cancelled, "booking_id", "status")
    pay_b = before.payments.dropDuplicates(["payment_id"]).join(
        before.invoices.select("invoice_id", "member_id"), "invoice_id", "left")
    pay_a = after.payments.dropDuplicates(["payment_id"]).join(
        after.invoices.select("invoice_id", "member_id"), "invoice_id", "left")
    payments = _diff(pay_b, pay_a, "payment_id", "status").where(F.col("new_value") == "Cancelled")
    was_open = before.access_log.where(F.col("exited_at").isNull()).hint("shuffle_hash")
    closed = after.access_log.where(F.col("exited_at").isNotNull())
    exits = _diff(was_open, closed, "access_id", "exited_at").dropDuplicates(["row_id"])  # the log may hold a row twice
    parts = [
        plans.select(F.lit("memberships").alias("table_name"), "row_id", F.lit("plan changed").alias("change"),
                     "old_value", "new_value", "member_id"),
        bookings.select(F.lit("bookings").alias("table_name"), "row_id", F.lit("booking cancelled").alias("change"),
                        "old_value", "new_value", "member_id"),
        payments.select(F.lit("payments").alias("table_name"), "row_id", F.lit("payment cancelled").alias("change"),
                        "old_value", "new_value", "member_id"),
        exits.select(F.lit("access_log").alias("table_name"), "row_id", F.lit("exit recorded").alias("change"),
                     "old_value", "new_value", "member_id"),
    ]
    return reduce(lambda x, y: x.unionByName(y), parts)


STATES_NEXT = ("entry_id bigint, membership_id bigint, booking_id bigint, payment_id bigint, access_id bigint, "
               "member_id bigint, plan_type_id bigint, status string, cancel_reason string, exited_at timestamp_ntz")


def later_state(t: Tables) -> dict[str, DataFrame]:
    """The later snapshot in ``states_next``, as one frame per table; as in the access log itself, its rows may come twice."""
    entries = t.spark.read.schema(STATES_NEXT).parquet(t.path("states_next"))
    rows = lambda key, *cols: entries.where(F.col(key).isNotNull()).select(key, *cols)
    payments = rows("payment_id", "status").distinct().join(t.payments.select("payment_id", "invoice_id").distinct(), "payment_id", "left")
    return {"memberships": rows("membership_id", "member_id", "plan_type_id", "status").distinct(),
            "bookings": rows("booking_id", "member_id", "status", "cancel_reason").distinct(), "payments": payments,
            "access_log": rows("access_id", "member_id", "exited_at"), "invoices": t.invoices}


def audit_change_log(spark: SparkSession, source: str, after: Source | None = None, out: str | None = None,
                     actor: str | None = None) -> DataFrame:
    """Audit rows between the tables in ``source`` and a later snapshot, by default the table ``states_next``.

    ``changed_by`` is the ``actor`` given, by default the user who runs the session.
    """
    before = Tables(spark, source)
    rows = audit_rows(before, Tables.of(spark, later_state(before) if after is None else after))
    rows = rows.withColumn("changed_by", F.current_user() if actor is None else F.lit(actor))
    if out:
        write_table(rows, out, "audit_log")
    return rows


def invoice_reactions(before: DataFrame, after: DataFrame, t: Tables) -> DataFrame:
    """What invoice status changes imply for memberships and bookings.

    Paid: the invoice's membership becomes Active, unless it is Cancelled, and
    its booking, when Pending, becomes Confirmed.  Overdue: the invoice's
    membership, when Active, becomes Suspended.  One row per affected (table,
    row) with old and new status.
    """
    changed = (before.select("invoice_id", F.col("status").alias("old")).join(
        after.select("invoice_id", "membership_id", "booking_id", F.col("status").alias("new")), "invoice_id")
        .where(F.col("old") != F.col("new")))
    to_active = changed.where(F.col("new") == "Paid").select("membership_id", F.lit("Active").alias("target"))
    to_suspended = changed.where(F.col("new") == "Overdue").select("membership_id",
                                                                   F.lit("Suspended").alias("target"))
    # When one membership has invoices moving both ways in one batch, suspension wins.
    targets = (to_active.unionByName(to_suspended).where(F.col("membership_id").isNotNull())
               .groupBy("membership_id").agg(F.max("target").alias("target")))
    ms = (t.memberships.select("membership_id", "member_id", F.col("status").alias("old_status"))
          .join(targets, "membership_id").where(F.col("old_status") != F.col("target"))
          .where(F.when(F.col("target") == "Active", F.col("old_status") != "Cancelled").otherwise(F.col("old_status") == "Active"))
          .select(F.lit("memberships").alias("table_name"), F.col("membership_id").alias("row_id"), "member_id",
                  "old_status", F.col("target").alias("new_status")))
    paid_bookings = changed.where((F.col("new") == "Paid") & F.col("booking_id").isNotNull()).select("booking_id")
    bk = (t.bookings.where(F.col("status") == "Pending").join(paid_bookings.distinct(), "booking_id")
          .select(F.lit("bookings").alias("table_name"), F.col("booking_id").alias("row_id"), "member_id",
                  F.col("status").alias("old_status"), F.lit("Confirmed").alias("new_status")))
    return ms.unionByName(bk)


def membership_state_from_invoices(spark: SparkSession, source: str, after: DataFrame | None = None,
                                   out: str | None = None) -> DataFrame:
    """Membership and booking changes that follow from invoice status changes.

    ``after`` is a later snapshot of the invoices, by default the table
    ``invoices_next``.  With ``out`` the changed memberships and bookings are
    written too.  Nothing reacts to those changes in turn, so one pass is all.
    """
    t = Tables(spark, source)
    if after is None:
        columns = "invoice_id bigint, membership_id bigint, booking_id bigint, status string"
        after = spark.read.schema(columns).parquet(t.path("invoices_next"))
    rows = invoice_reactions(t.invoices, after, t)
    if out:
        write_state_changes(t, rows, out)
    return rows


def write_state_changes(t: Tables, changes: DataFrame, out: str) -> None:
    """Write the rows of ``invoice_reactions``, and the memberships and bookings with their new status."""
    changes = changes.checkpoint(eager=True)
    write_table(changes, out, "state_changes")
    for table, key in (("memberships", "membership_id"), ("bookings", "booking_id")):
        rows = t.table(table)
        new = changes.where(F.col("table_name") == table).select(F.col("row_id").alias(key), F.col("new_status").alias("_new"))
        write_table(rows.join(new, key, "left").withColumn("status", F.coalesce("_new", "status")).select(*rows.columns), out, table)


EXTRA_QUERIES = ("audit_change_log", "membership_state_from_invoices")
