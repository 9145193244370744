"""Billing jobs: late fees, service blocking, reminders, balances, numbering, notices.

Every job is set-based: one pass of joins and aggregates over all invoices,
with the changed rows merged into a new version of the table.  Given
``out``, the new tables are written there; the report is returned either way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import money, months_before
from deskflow.functions.measures import debtors, paid_payments, paid_per_invoice
from deskflow.operators.numbering import format_number, highest_number
from deskflow.sinks import notifications, post_notifications, settled, write_table
from deskflow.sources.schema import OPEN_INVOICE
from deskflow.sources.tables import AS_OF, Source, Tables, as_of_value, now_col, today_col

LINE_TYPE = "struct<line_id: bigint, concept: string, concept_type: string, ref_id: bigint, quantity: int, " \
            "unit_price: decimal(10,2), amount: decimal(10,2)>"


def _line_id_base(invoices: DataFrame):
    """Scalar: the largest line_id in use; new lines get base + invoice_id, unique and unused."""
    return invoices.select(F.explode("lines").alias("l")).select(
        F.coalesce(F.max("l.line_id"), F.lit(0))).scalar()


def _merge(base: DataFrame, changes: DataFrame, key: str, changed_cols: list[str]) -> DataFrame:
    """Replace ``changed_cols`` of the rows of ``base`` that appear in ``changes`` (same key)."""
    renamed = changes.select(key, *[F.col(c).alias(f"__new_{c}") for c in changed_cols],
                             F.lit(True).alias("__hit"))
    joined = base.join(renamed, key, "left")
    cols = []
    for c in base.columns:
        if c in changed_cols:
            cols.append(F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).cast(
                base.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def apply_late_fees(spark: SparkSession, source: Source, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """One-time late fee on open overdue invoices without a surcharge; appends a surcharge line.

    fee = balance x 5 % x started 30-day periods overdue, rounded half up.
    Written invoices carry the fee as surcharge, so a second run finds nothing.
    """
    t = Tables.of(spark, source)
    today = today_col(as_of)
    periods = F.ceil(F.datediff(today, "due_on").cast("decimal(10,0)") / F.lit(30))
    cand = t.invoices.where(F.col("status").isin(*OPEN_INVOICE) & (F.col("due_on") < today)
                            & (F.col("surcharge") == 0))
    fee = money(F.col("balance") * F.lit(0.05).cast("decimal(3,2)") * periods)
    report = (cand.select("invoice_id", "subtotal", "balance", fee.alias("fee")).where(F.col("fee") > 0)
              .select("invoice_id", "fee", money(F.col("subtotal") + F.col("fee")).alias("new_total"),
                      money(F.col("balance") + F.col("fee")).alias("new_balance"),
                      F.lit("Overdue").alias("new_status")))
    if out:
        report = settled(report)
        base = _line_id_base(t.invoices)
        line = F.struct((F.lit(base) + F.col("invoice_id")).cast("bigint").alias("line_id"),
                        F.lit("Late payment surcharge").alias("concept"), F.lit("Surcharge").alias("concept_type"),
                        F.lit(None).cast("bigint").alias("ref_id"), F.lit(1).alias("quantity"),
                        F.col("fee").alias("unit_price"), F.col("fee").alias("amount"))
        changes = (report.join(t.invoices.select("invoice_id", "lines"), "invoice_id")
                   .select("invoice_id", F.col("fee").alias("surcharge"), F.col("new_total").alias("total"),
                           F.col("new_balance").alias("balance"), F.col("new_status").alias("status"),
                           F.concat("lines", F.array(line)).alias("lines")))
        write_table(_merge(t.invoices, changes, "invoice_id", ["surcharge", "total", "balance", "status", "lines"]),
                    out, "invoices")
    return report


APPLY_LATE_FEES_SQL = """
WITH c AS (SELECT invoice_id, subtotal, balance,
             round(balance * 0.05 * CAST(ceil((DATE '2026-06-15' - due_on) / 30) AS INTEGER), 2) AS fee
           FROM invoices WHERE status IN ('Pending', 'Partial', 'Overdue') AND due_on < DATE '2026-06-15'
             AND surcharge = 0)
SELECT invoice_id, CAST(fee AS DECIMAL(10,2)) AS fee, CAST(subtotal + fee AS DECIMAL(10,2)) AS new_total,
       CAST(balance + fee AS DECIMAL(10,2)) AS new_balance, 'Overdue' AS new_status
FROM c WHERE fee > 0
"""


def block_delinquent_services(spark: SparkSession, source: Source, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Block every Active service order of members holding an open invoice past due."""
    t = Tables.of(spark, source)
    report = (t.service_orders.where(F.col("status") == "Active").join(debtors(t, as_of), "member_id", "left_semi")
              .select("order_id", "member_id", F.lit("Blocked").alias("new_status")))
    if out:
        report = settled(report)
        write_table(_merge(t.service_orders, report.select("order_id", F.col("new_status").alias("status")),
                           "order_id", ["status"]), out, "service_orders")
    return report


BLOCK_DELINQUENT_SERVICES_SQL = """
SELECT o.order_id, o.member_id, 'Blocked' AS new_status FROM service_orders o
WHERE o.status = 'Active' AND EXISTS (
  SELECT 1 FROM invoices i WHERE i.member_id = o.member_id AND i.status IN ('Pending', 'Partial', 'Overdue')
    AND i.due_on < DATE '2026-06-15')
"""


def payment_reminders(spark: SparkSession, source: Source, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """One reminder per Pending or Partial invoice with a positive stored balance."""
    t = Tables.of(spark, source)
    i = t.invoices.where(F.col("status").isin("Pending", "Partial") & (F.col("balance") > 0))
    report = i.select("invoice_id", "member_id", "invoice_number", "balance", F.lit("User").alias("recipient"),
                      F.format_string("Invoice %s has an outstanding balance of %s", "invoice_number",
                                      F.col("balance").cast("string")).alias("message"),
                      now_col(as_of).alias("created_at"))
    if out:
        report = settled(report)
        post_notifications(spark, notifications(report, "payment_reminder", "invoice_id", "User",
                                                F.lit("Payment reminder"), F.col("message"), F.col("created_at")),
                           out)
    return report


PAYMENT_REMINDERS_SQL = """
SELECT invoice_id, member_id, invoice_number, balance, 'User' AS recipient,
       printf('Invoice %s has an outstanding balance of %s', invoice_number, CAST(balance AS VARCHAR)) AS message,
       TIMESTAMP '2026-06-15 00:00:00' AS created_at
FROM invoices WHERE status IN ('Pending', 'Partial') AND balance > 0
"""


def monthly_billing_summary(spark: SparkSession, source: Source, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Amounts billed (non-void) and collected since one calendar month before the business time."""
    t = Tables.of(spark, source)
    since = months_before(as_of, 1)
    billed = (t.invoices.where((F.col("status") != "Void") & (F.col("issued_on") >= F.to_date(since)))
              .select(F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(20,2)")).scalar())
    collected = (paid_payments(t).where(F.col("paid_at") >= since)
                 .select(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)")).scalar())
    report = spark.range(1).select(
        billed.alias("billed"), collected.alias("collected"), F.lit("Administrator").alias("recipient"))
    report = report.select("billed", "collected", "recipient",
                           F.format_string("Last month: billed %s, collected %s", F.col("billed").cast("string"),
                                           F.col("collected").cast("string")).alias("message"),
                           now_col(as_of).alias("created_at"))
    if out:
        post_notifications(spark, notifications(report, "monthly_billing", None, "Administrator",
                                                F.lit("Monthly billing"), F.col("message"), F.col("created_at")),
                           out, keys=("kind", "created_at"))
    return report


MONTHLY_BILLING_SUMMARY_SQL = """
WITH s AS (SELECT
  CAST((SELECT coalesce(sum(total), 0) FROM invoices WHERE status <> 'Void'
        AND issued_on >= CAST(TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 1 MONTH AS DATE)) AS DECIMAL(20,2)) AS billed,
  CAST((SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM payments) WHERE status = 'Paid'
        AND paid_at >= TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 1 MONTH) AS DECIMAL(20,2)) AS collected)
SELECT billed, collected, 'Administrator' AS recipient,
       printf('Last month: billed %s, collected %s', CAST(billed AS VARCHAR), CAST(collected AS VARCHAR)) AS message,
       TIMESTAMP '2026-06-15 00:00:00' AS created_at
FROM s
"""


def ytd_income_notice(spark: SparkSession, source: Source, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Income collected so far in the year of the business day, posted to the accountant."""
    t = Tables.of(spark, source)
    year = as_of_value(as_of).year
    start = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    income = (paid_payments(t).where((F.col("paid_at") >= start) & (F.col("paid_at") < end))
              .select(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)")).scalar())
    report = spark.range(1).select(F.lit(year).alias("year"), income.alias("income"))
    report = report.select("year", "income", F.lit("Accountant").alias("recipient"),
                           F.format_string("Income %d to date: %s", "year", F.col("income").cast("string"))
                           .alias("message"), now_col(as_of).alias("created_at"))
    if out:
        post_notifications(spark, notifications(report, "ytd_income", None, "Accountant",
                                                F.lit("Year-to-date income"), F.col("message"), F.col("created_at")),
                           out, keys=("kind", "created_at"))
    return report


YTD_INCOME_NOTICE_SQL = """
WITH s AS (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS income
           FROM (SELECT DISTINCT * FROM payments) WHERE status = 'Paid' AND year(paid_at) = 2026)
SELECT 2026 AS year, income, 'Accountant' AS recipient,
       printf('Income %d to date: %s', 2026, CAST(income AS VARCHAR)) AS message,
       TIMESTAMP '2026-06-15 00:00:00' AS created_at
FROM s
"""


def invoice_balances(spark: SparkSession, source: Source, out: str | None = None) -> DataFrame:
    """Recompute every invoice's paid amount, balance and status from its payments."""
    t = Tables.of(spark, source)
    i = t.invoices.select("invoice_id", "total", "balance", "status").join(paid_per_invoice(t), "invoice_id", "left")
    paid = F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(20,2)")
    balance = F.when(F.col("status") == "Void", F.lit(0)).otherwise(
        F.greatest(F.col("total") - paid, F.lit(0))).cast("decimal(20,2)")
    new_status = (F.when(F.col("status") == "Void", "Void")
                  .when((paid >= F.col("total")) & (F.col("total") > 0), "Paid")
                  .when((paid > 0) & (paid < F.col("total")), "Partial")
                  .when(F.col("status").isin("Pending", "Overdue"), F.col("status"))
                  .otherwise("Pending"))
    report = i.select("invoice_id", paid.alias("paid"), balance.alias("balance"), new_status.alias("new_status"),
                      F.col("balance").alias("old_balance"), F.col("status").alias("old_status"))
    report = report.select("invoice_id", "paid", "balance", "new_status",
                           ((F.col("balance") != F.col("old_balance")) | (F.col("new_status") != F.col("old_status")))
                           .alias("changed"))
    if out:
        report = settled(report)
        changes = report.where("changed").select("invoice_id", "balance", F.col("new_status").alias("status"))
        write_table(_merge(t.invoices, changes, "invoice_id", ["balance", "status"]), out, "invoices")
    return report


INVOICE_BALANCES_SQL = """
WITH p AS (SELECT invoice_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments)
           WHERE status = 'Paid' GROUP BY invoice_id),
r AS (SELECT i.invoice_id, CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid, i.total, i.status AS old_status,
             i.balance AS old_balance
      FROM invoices i LEFT JOIN p USING (invoice_id)),
s AS (SELECT invoice_id, paid,
        CAST(CASE WHEN old_status = 'Void' THEN 0 ELSE greatest(total - paid, 0) END AS DECIMAL(20,2)) AS balance,
        CASE WHEN old_status = 'Void' THEN 'Void' WHEN paid >= total AND total > 0 THEN 'Paid'
             WHEN paid > 0 AND paid < total THEN 'Partial'
             WHEN old_status IN ('Pending', 'Overdue') THEN old_status ELSE 'Pending' END AS new_status,
        old_status, old_balance FROM r)
SELECT invoice_id, paid, balance, new_status, (balance <> old_balance OR new_status <> old_status) AS changed FROM s
"""


def invoices_without_lines(spark: SparkSession, source: Source, out: str | None = None) -> DataFrame:
    """Give every invoice without detail lines one generated line covering its subtotal."""
    t = Tables.of(spark, source)
    empty = t.invoices.where(F.size("lines") == 0)
    concept_type = F.when(F.col("origin") == "Consolidated", "Membership").otherwise(F.col("origin"))
    ref_id = (F.when(F.col("origin") == "Membership", F.col("membership_id"))
              .when(F.col("origin").isin("Booking", "Penalty"), F.col("booking_id")))
    report = empty.select("invoice_id", concept_type.alias("concept_type"), ref_id.cast("bigint").alias("ref_id"),
                          F.lit(1).alias("quantity"), F.col("subtotal").alias("amount"))
    if out:
        report = settled(report)
        base = _line_id_base(t.invoices)
        line = F.struct((F.lit(base) + F.col("invoice_id")).cast("bigint").alias("line_id"),
                        F.col("concept_type").alias("concept"), F.col("concept_type"), F.col("ref_id"),
                        F.col("quantity"), F.col("amount").alias("unit_price"), F.col("amount"))
        changes = report.select("invoice_id", F.array(line).alias("lines"))
        write_table(_merge(t.invoices, changes, "invoice_id", ["lines"]), out, "invoices")
    return report


INVOICES_WITHOUT_LINES_SQL = """
SELECT invoice_id, CASE WHEN origin = 'Consolidated' THEN 'Membership' ELSE origin END AS concept_type,
       CASE WHEN origin = 'Membership' THEN membership_id WHEN origin IN ('Booking', 'Penalty') THEN booking_id END
         AS ref_id,
       1 AS quantity, subtotal AS amount
FROM invoices WHERE len(lines) = 0
"""


def invoice_numbering(spark: SparkSession, source: Source, as_of=AS_OF, count: int = 1000) -> DataFrame:
    """Allocate ``count`` invoice numbers of the business year after the year's highest existing number."""
    t = Tables.of(spark, source)
    year = as_of_value(as_of).year
    base = highest_number(t.invoices, year)
    seq = spark.range(1, count + 1).select(F.col("id").alias("seq"))
    return seq.select("seq", format_number(year, base + F.col("seq")).alias("invoice_number"))


INVOICE_NUMBERING_SQL = """
WITH b AS (SELECT coalesce(max(CAST(regexp_extract(invoice_number, '^INV-2026-(\\d+)$', 1) AS HUGEINT)), 0) AS base
           FROM invoices WHERE invoice_number LIKE 'INV-2026-%'
             AND regexp_extract(invoice_number, '^INV-2026-(\\d+)$', 1) <> '')
SELECT s.seq, 'INV-2026-' || CASE WHEN length(CAST(b.base + s.seq AS VARCHAR)) < 4
                                 THEN lpad(CAST(b.base + s.seq AS VARCHAR), 4, '0')
                                 ELSE CAST(b.base + s.seq AS VARCHAR) END AS invoice_number
FROM range(1, 1001) s(seq), b
"""
