"""Per-key measures used by many queries: membership in force, debt, payments.

Each returns a DataFrame keyed by member or invoice, computed for all keys
at once with joins and grouped aggregates (never one key per call).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.sources.schema import OPEN_INVOICE
from deskflow.sources.tables import Tables, as_of_value


def effective_end(end: Column, start: Column, duration_days: Column) -> Column:
    """Stored end date, or start + plan duration when the stored end is missing or not after start."""
    return F.when(end.isNull() | (end <= start), F.date_add(start, duration_days)).otherwise(end)


def memberships_with_end(t: Tables) -> DataFrame:
    """Memberships with ``eff_end`` (null when the end is unusable and the plan unknown)."""
    plans = t.plan_types.select("plan_type_id", "duration_days")
    m = t.memberships.join(plans, "plan_type_id", "left")
    return m.withColumn("eff_end", effective_end(F.col("end_date"), F.col("start_date"), F.col("duration_days")))


def in_force_on(day: Column, t: Tables) -> DataFrame:
    """Memberships in force on a (literal) day: Active and start <= day <= effective end."""
    m = memberships_with_end(t)
    return m.where((F.col("status") == "Active") & (F.col("start_date") <= day) & (day <= F.col("eff_end")))


def members_in_force(t: Tables, as_of) -> DataFrame:
    """member_id of members holding a membership in force on the business day."""
    day = F.lit(as_of_value(as_of).date())
    return in_force_on(day, t).select("member_id").distinct()


def debtors(t: Tables, as_of, min_days_overdue: int = 0) -> DataFrame:
    """member_id of members holding an open invoice overdue by more than min_days_overdue days."""
    cutoff = as_of_value(as_of).date() - dt.timedelta(days=min_days_overdue)
    return (
        t.invoices.where(F.col("status").isin(*OPEN_INVOICE) & (F.col("due_on") < F.lit(cutoff)))
        .select("member_id")
        .distinct()
    )


def renewals(t: Tables) -> DataFrame:
    """Per member: non-cancelled memberships minus one, floored at zero."""
    return (
        t.memberships.where(F.col("status") != "Cancelled")
        .groupBy("member_id")
        .agg(F.greatest(F.count(F.lit(1)) - 1, F.lit(0)).alias("renewals"))
    )


def paid_payments(t: Tables) -> DataFrame:
    """Payments with status 'Paid', each payment_id once.

    Copies of a payment agree on every column, so ``distinct`` drops them and
    still lets a caller's filters reach the scan.
    """
    p = t.payments.where(F.col("status") == "Paid").select("payment_id", "invoice_id", "method", "amount", "paid_at")
    return p.distinct()


def paid_per_invoice(t: Tables) -> DataFrame:
    """invoice_id, paid: sum of its 'Paid' payments (invoices without any are absent)."""
    return paid_payments(t).groupBy("invoice_id").agg(F.sum("amount").alias("paid"))


def paid_per_member(t: Tables) -> DataFrame:
    """member_id (invoice holder), paid: sum of 'Paid' payments on the member's invoices.

    Payments are first summed per invoice, so the join to invoices carries one
    row per invoice instead of one per payment.
    """
    per_invoice = paid_per_invoice(t)
    holders = t.invoices.select("invoice_id", "member_id")
    return per_invoice.join(holders, "invoice_id").groupBy("member_id").agg(F.sum("paid").alias("paid"))
