"""Invoice and payment reports.

The payment feed re-delivers some rows as identical copies; every sum over
payments keeps one row per ``payment_id``.  Payments are summed per invoice
before they meet the invoices table, and per member before member names
are joined, so each join carries one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.functions.columns import money, months_before, once, percent
from deskflow.functions.measures import paid_payments, paid_per_invoice, paid_per_member
from deskflow.sources.schema import OPEN_INVOICE, PAYMENT_METHODS
from deskflow.sources.tables import AS_OF, Source, Tables, as_of_value, today_col


def _names(t: Tables) -> DataFrame:
    return t.members.select("member_id", "first_name", "last_name")


def _top(df: DataFrame, col: str, key: str, n: int) -> DataFrame:
    return df.orderBy(F.col(col).desc(), F.col(key).asc()).limit(n)


def _zero(c: str, precision: int = 20) -> "F.Column":
    return F.coalesce(F.col(c), F.lit(0)).cast(f"decimal({precision},2)")


def _paid_in_year(t: Tables, year: int) -> DataFrame:
    start = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    return paid_payments(t).where((F.col("paid_at") >= start) & (F.col("paid_at") < end))


def payments_by_method(spark: SparkSession, source: Source, method: str = "Card") -> DataFrame:
    """Paid payments made with one method, with the invoice number."""
    t = Tables.of(spark, source)
    p = paid_payments(t).where(F.col("method") == method)
    return (p.join(t.invoices.select("invoice_id", "invoice_number"), "invoice_id")
            .select("payment_id", "invoice_number", "amount", "paid_at"))


PAYMENTS_BY_METHOD_SQL = """
SELECT DISTINCT p.payment_id, i.invoice_number, p.amount, p.paid_at
FROM payments p JOIN invoices i ON i.invoice_id = p.invoice_id
WHERE p.status = 'Paid' AND p.method = 'Card'
"""


def open_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Pending and Partial invoices with a positive stored balance, with the holder's name."""
    t = Tables.of(spark, source)
    i = t.invoices.where(F.col("status").isin("Pending", "Partial") & (F.col("balance") > 0))
    return i.join(_names(t), "member_id").select(
        "invoice_number", "first_name", "last_name", "total", "balance", "due_on")


OPEN_BALANCES_SQL = """
SELECT i.invoice_number, m.first_name, m.last_name, i.total, i.balance, i.due_on
FROM invoices i JOIN members m ON m.member_id = i.member_id
WHERE i.status IN ('Pending', 'Partial') AND i.balance > 0
"""


def recent_cancelled_payments(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Cancelled payments since three calendar months before the business time."""
    t = Tables.of(spark, source)
    p = once(t.payments.where((F.col("status") == "Cancelled") & (F.col("paid_at") >= months_before(as_of, 3)))
             .select("payment_id", "invoice_id", "amount", "paid_at"), "payment_id")
    return (p.join(t.invoices.select("invoice_id", "invoice_number"), "invoice_id")
            .select("payment_id", "invoice_number", "amount", "paid_at"))


RECENT_CANCELLED_PAYMENTS_SQL = """
SELECT DISTINCT p.payment_id, i.invoice_number, p.amount, p.paid_at
FROM payments p JOIN invoices i ON i.invoice_id = p.invoice_id
WHERE p.status = 'Cancelled' AND p.paid_at >= TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 3 MONTH
"""


def invoices_by_origin(spark: SparkSession, source: Source, origin: str = "Membership") -> DataFrame:
    """Invoices of one origin with the holder's name."""
    t = Tables.of(spark, source)
    i = t.invoices.where(F.col("origin") == origin)
    return i.join(_names(t), "member_id").select(
        "invoice_number", "first_name", "last_name", "total", "status", "issued_on")


INVOICES_BY_ORIGIN_SQL = """
SELECT i.invoice_number, m.first_name, m.last_name, i.total, i.status, i.issued_on
FROM invoices i JOIN members m ON m.member_id = i.member_id WHERE i.origin = 'Membership'
"""


def last_month_income_by_origin(spark: SparkSession, source: Source, as_of=AS_OF,
                                origin: str = "Membership") -> DataFrame:
    """Paid income since one calendar month before the business time, on invoices of one origin."""
    t = Tables.of(spark, source)
    p = paid_payments(t).where(F.col("paid_at") >= months_before(as_of, 1))
    inv = t.invoices.where(F.col("origin") == origin).select("invoice_id")
    return p.join(inv, "invoice_id", "left_semi").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("income"))


LAST_MONTH_INCOME_BY_ORIGIN_SQL = """
SELECT CAST(coalesce(sum(p.amount), 0) AS DECIMAL(20,2)) AS income
FROM (SELECT DISTINCT * FROM payments) p
WHERE p.status = 'Paid' AND p.paid_at >= TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 1 MONTH
  AND EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = p.invoice_id AND i.origin = 'Membership')
"""


def members_never_paid_by_method(spark: SparkSession, source: Source, method: str = "Wallet") -> DataFrame:
    """Members with no payment of the given method (any status) on an invoice they hold."""
    t = Tables.of(spark, source)
    p = t.payments.where(F.col("method") == method).select("invoice_id").distinct()
    holders = t.invoices.select("invoice_id", "member_id").join(p, "invoice_id", "left_semi").select("member_id")
    return _names(t).join(holders, "member_id", "left_anti")


MEMBERS_NEVER_PAID_BY_METHOD_SQL = """
SELECT m.member_id, m.first_name, m.last_name FROM members m
WHERE NOT EXISTS (SELECT 1 FROM payments p JOIN invoices i ON i.invoice_id = p.invoice_id
                  WHERE i.member_id = m.member_id AND p.method = 'Wallet')
"""


def avg_spend_per_paying_member(spark: SparkSession, source: Source) -> DataFrame:
    """Mean total paid per invoice holder who paid anything."""
    t = Tables.of(spark, source)
    return paid_per_member(t).agg(F.round(F.avg("paid"), 2).cast("decimal(20,2)").alias("avg_spend"))


AVG_SPEND_PER_PAYING_MEMBER_SQL = """
SELECT CAST(round(avg(spend), 2) AS DECIMAL(20,2)) AS avg_spend
FROM (SELECT i.member_id, sum(p.amount) AS spend FROM (SELECT DISTINCT * FROM payments) p
      JOIN invoices i ON i.invoice_id = p.invoice_id WHERE p.status = 'Paid' GROUP BY i.member_id)
"""


def top_payers(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """The n members who paid the most."""
    t = Tables.of(spark, source)
    named = paid_per_member(t).join(_names(t), "member_id")
    return _top(named, "paid", "member_id", n).select(
        "member_id", "first_name", "last_name", F.col("paid").cast("decimal(20,2)"))


TOP_PAYERS_SQL = """
SELECT m.member_id, m.first_name, m.last_name, CAST(sum(p.amount) AS DECIMAL(20,2)) AS paid
FROM (SELECT DISTINCT * FROM payments) p JOIN invoices i ON i.invoice_id = p.invoice_id
JOIN members m ON m.member_id = i.member_id
WHERE p.status = 'Paid'
GROUP BY m.member_id, m.first_name, m.last_name ORDER BY paid DESC, m.member_id LIMIT 5
"""


def large_invoices(spark: SparkSession, source: Source, min: str = "1000000.00") -> DataFrame:
    """Invoices with a total above ``min``, any status."""
    t = Tables.of(spark, source)
    return (t.invoices.where(F.col("total") > F.lit(min).cast("decimal(12,2)"))
            .select("invoice_number", "member_id", "total", "status"))


LARGE_INVOICES_SQL = """
SELECT invoice_number, member_id, total, status FROM invoices WHERE total > 1000000.00
"""


def late_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Paid payments made after their invoice's due date."""
    t = Tables.of(spark, source)
    p = paid_payments(t).join(t.invoices.select("invoice_id", "invoice_number", "due_on"), "invoice_id")
    p = p.where(F.to_date("paid_at") > F.col("due_on"))
    return p.select("payment_id", "invoice_number", "due_on", "paid_at",
                    F.datediff(F.to_date("paid_at"), "due_on").cast("int").alias("days_late"))


LATE_PAYMENTS_SQL = """
SELECT DISTINCT p.payment_id, i.invoice_number, i.due_on, p.paid_at,
       CAST(CAST(p.paid_at AS DATE) - i.due_on AS INTEGER) AS days_late
FROM payments p JOIN invoices i ON i.invoice_id = p.invoice_id
WHERE p.status = 'Paid' AND CAST(p.paid_at AS DATE) > i.due_on
"""


def income_this_year(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Total paid in the calendar year of the business day."""
    t = Tables.of(spark, source)
    year = as_of_value(as_of).year
    return _paid_in_year(t, year).agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("income"))


INCOME_THIS_YEAR_SQL = """
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS income
FROM (SELECT DISTINCT * FROM payments) WHERE status = 'Paid' AND year(paid_at) = 2026
"""


def void_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Void invoices with their reason."""
    t = Tables.of(spark, source)
    return t.invoices.where(F.col("status") == "Void").select("invoice_number", "member_id", "total", "void_reason")


VOID_INVOICES_SQL = """
SELECT invoice_number, member_id, total, void_reason FROM invoices WHERE status = 'Void'
"""


def large_open_invoices(spark: SparkSession, source: Source, min: str = "200000.00") -> DataFrame:
    """Open invoices whose stored balance exceeds ``min``, with the holder."""
    t = Tables.of(spark, source)
    i = t.invoices.where(F.col("status").isin(*OPEN_INVOICE) & (F.col("balance") > F.lit(min).cast("decimal(12,2)")))
    return i.join(_names(t), "member_id").select("invoice_number", "first_name", "last_name", "balance", "status")


LARGE_OPEN_INVOICES_SQL = """
SELECT i.invoice_number, m.first_name, m.last_name, i.balance, i.status
FROM invoices i JOIN members m ON m.member_id = i.member_id
WHERE i.status IN ('Pending', 'Partial', 'Overdue') AND i.balance > 200000.00
"""


def income_per_method(spark: SparkSession, source: Source) -> DataFrame:
    """Total paid per payment method: the four canonical ones plus any other present, 0 when never paid."""
    t = Tables.of(spark, source)
    canonical = spark.createDataFrame([(m,) for m in PAYMENT_METHODS], "method string")
    methods = canonical.unionByName(t.payments.select("method").distinct()).distinct()
    sums = paid_payments(t).groupBy("method").agg(F.sum("amount").alias("income"))
    return methods.join(sums, "method", "left").select("method", _zero("income").alias("income"))


INCOME_PER_METHOD_SQL = """
WITH m AS (SELECT * FROM (VALUES ('Card'), ('Cash'), ('Transfer'), ('Wallet')) v(method)
           UNION SELECT DISTINCT method FROM payments),
s AS (SELECT method, sum(amount) AS income FROM (SELECT DISTINCT * FROM payments) WHERE status = 'Paid'
      GROUP BY method)
SELECT m.method, CAST(coalesce(s.income, 0) AS DECIMAL(20,2)) AS income FROM m LEFT JOIN s USING (method)
"""


def _billed_per_company(t: Tables) -> DataFrame:
    per_member = (t.invoices.where(F.col("status") != "Void")
                  .groupBy("member_id").agg(F.sum("total").alias("billed")))
    return (per_member.join(t.members.where(F.col("company_id").isNotNull()).select("member_id", "company_id"),
                            "member_id")
            .groupBy("company_id").agg(F.sum("billed").alias("billed")))


def billed_per_company(spark: SparkSession, source: Source) -> DataFrame:
    """Total billed (non-void) to members of each company; companies without billing omitted."""
    t = Tables.of(spark, source)
    return (_billed_per_company(t)
            .join(t.companies.select("company_id", F.col("name").alias("company_name")), "company_id")
            .select("company_id", "company_name", F.col("billed").cast("decimal(20,2)")))


BILLED_PER_COMPANY_SQL = """
SELECT c.company_id, c.name AS company_name, CAST(sum(i.total) AS DECIMAL(20,2)) AS billed
FROM invoices i JOIN members m ON m.member_id = i.member_id JOIN companies c ON c.company_id = m.company_id
WHERE i.status <> 'Void' GROUP BY c.company_id, c.name
"""


def billing_per_company_all(spark: SparkSession, source: Source) -> DataFrame:
    """Total billed (non-void) to members of every company, 0 for companies without billing."""
    t = Tables.of(spark, source)
    return (t.companies.select("company_id", F.col("name").alias("company_name"))
            .join(_billed_per_company(t), "company_id", "left")
            .select("company_id", "company_name", _zero("billed").alias("billed")))


BILLING_PER_COMPANY_ALL_SQL = """
SELECT c.company_id, c.name AS company_name, CAST(coalesce(sum(i.total), 0) AS DECIMAL(20,2)) AS billed
FROM companies c LEFT JOIN members m ON m.company_id = c.company_id
LEFT JOIN invoices i ON i.member_id = m.member_id AND i.status <> 'Void'
GROUP BY c.company_id, c.name
"""


def income_by_month_last_year(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Paid income per calendar month since one calendar year before the business time."""
    t = Tables.of(spark, source)
    p = paid_payments(t).where(F.col("paid_at") >= months_before(as_of, 12))
    return (p.groupBy(F.year("paid_at").alias("year"), F.month("paid_at").alias("month"))
            .agg(F.sum("amount").cast("decimal(20,2)").alias("income")))


INCOME_BY_MONTH_LAST_YEAR_SQL = """
SELECT CAST(year(paid_at) AS INTEGER) AS year, CAST(month(paid_at) AS INTEGER) AS month,
       CAST(sum(amount) AS DECIMAL(20,2)) AS income
FROM (SELECT DISTINCT * FROM payments)
WHERE status = 'Paid' AND paid_at >= TIMESTAMP '2026-06-15 00:00:00' - INTERVAL 1 YEAR
GROUP BY 1, 2
"""


def top_spenders_all_members(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """The n members with the highest total paid; members who paid nothing count as 0."""
    t = Tables.of(spark, source)
    spend = _names(t).join(paid_per_member(t), "member_id", "left").select(
        "member_id", "first_name", "last_name", _zero("paid").alias("spend"))
    return _top(spend, "spend", "member_id", n)


TOP_SPENDERS_ALL_MEMBERS_SQL = """
WITH s AS (SELECT i.member_id, sum(p.amount) AS spend FROM (SELECT DISTINCT * FROM payments) p
           JOIN invoices i ON i.invoice_id = p.invoice_id WHERE p.status = 'Paid' GROUP BY i.member_id)
SELECT m.member_id, m.first_name, m.last_name, CAST(coalesce(s.spend, 0) AS DECIMAL(20,2)) AS spend
FROM members m LEFT JOIN s USING (member_id) ORDER BY spend DESC, m.member_id LIMIT 10
"""


def income_per_registered_member(spark: SparkSession, source: Source) -> DataFrame:
    """All paid income divided by the number of members."""
    t = Tables.of(spark, source)
    income = paid_payments(t).select(F.coalesce(F.sum("amount"), F.lit(0))).scalar()
    members = t.members.select(F.count(F.lit(1))).scalar()
    value = F.round(income / F.when(members > 0, members.cast("decimal(20,0)")), 2).cast("decimal(20,2)")
    return spark.range(1).select(value.alias("value"))


INCOME_PER_REGISTERED_MEMBER_SQL = """
SELECT CAST(round((SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM payments) WHERE status = 'Paid')
                  / NULLIF((SELECT count(*) FROM members), 0), 2) AS DECIMAL(20,2)) AS value
"""


def company_income_share(spark: SparkSession, source: Source, min_pct: int = 20) -> DataFrame:
    """Companies whose members paid more than ``min_pct`` % of all paid income."""
    t = Tables.of(spark, source)
    total = paid_payments(t).select(F.sum("amount")).scalar()
    per_company = (paid_per_member(t).join(t.members.select("member_id", "company_id"), "member_id")
                   .groupBy("company_id").agg(F.sum("paid").alias("income")))
    pct = F.round(F.col("income") * 100 / total, 2).cast("decimal(10,2)")
    return (per_company.join(t.companies.select("company_id", F.col("name").alias("company_name")), "company_id")
            .select("company_id", "company_name", F.col("income").cast("decimal(20,2)"), pct.alias("pct"))
            .where(F.col("pct") > min_pct))


COMPANY_INCOME_SHARE_SQL = """
WITH p AS (SELECT * FROM (SELECT DISTINCT * FROM payments) WHERE status = 'Paid'),
c AS (SELECT c.company_id, c.name AS company_name, sum(p.amount) AS income
      FROM p JOIN invoices i ON i.invoice_id = p.invoice_id JOIN members m ON m.member_id = i.member_id
      JOIN companies c ON c.company_id = m.company_id GROUP BY c.company_id, c.name)
SELECT company_id, company_name, CAST(income AS DECIMAL(20,2)) AS income,
       CAST(round(income * 100 / (SELECT sum(amount) FROM p), 2) AS DECIMAL(10,2)) AS pct
FROM c WHERE round(income * 100 / (SELECT sum(amount) FROM p), 2) > 20
"""


def booking_invoices_above_average(spark: SparkSession, source: Source) -> DataFrame:
    """Booking invoices whose total exceeds the average total of booking invoices."""
    t = Tables.of(spark, source)
    b = t.invoices.where(F.col("origin") == "Booking")
    avg = b.select(F.avg("total")).scalar()
    return b.where(F.col("total") > avg).select("invoice_number", "booking_id", "total")


BOOKING_INVOICES_ABOVE_AVERAGE_SQL = """
SELECT invoice_number, booking_id, total FROM invoices
WHERE origin = 'Booking' AND total > (SELECT avg(total) FROM invoices WHERE origin = 'Booking')
"""


def avg_invoice_by_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Mean invoice total per plan, through the membership each invoice bills."""
    t = Tables.of(spark, source)
    i = t.invoices.where(F.col("membership_id").isNotNull()).select("membership_id", "total")
    per_plan = (i.join(t.memberships.select("membership_id", "plan_type_id"), "membership_id")
                .groupBy("plan_type_id").agg(F.round(F.avg("total"), 2).cast("decimal(14,2)").alias("avg_total")))
    return (per_plan.join(t.plan_types.select("plan_type_id", F.col("name").alias("plan_name")), "plan_type_id")
            .select("plan_type_id", "plan_name", "avg_total"))


AVG_INVOICE_BY_PLAN_SQL = """
SELECT p.plan_type_id, p.name AS plan_name, CAST(round(avg(i.total), 2) AS DECIMAL(14,2)) AS avg_total
FROM invoices i JOIN memberships x ON x.membership_id = i.membership_id
JOIN plan_types p ON p.plan_type_id = x.plan_type_id GROUP BY p.plan_type_id, p.name
"""


def single_method_payers(spark: SparkSession, source: Source) -> DataFrame:
    """Members whose paid payments all used one single method."""
    t = Tables.of(spark, source)
    methods = (paid_payments(t).select("invoice_id", "method").distinct()
               .join(t.invoices.select("invoice_id", "member_id"), "invoice_id")
               .groupBy("member_id").agg(F.count_distinct("method").alias("n"), F.min("method").alias("method")))
    return (methods.where(F.col("n") == 1).join(_names(t), "member_id")
            .select("member_id", "first_name", "last_name", "method"))


SINGLE_METHOD_PAYERS_SQL = """
SELECT m.member_id, m.first_name, m.last_name, min(p.method) AS method
FROM payments p JOIN invoices i ON i.invoice_id = p.invoice_id JOIN members m ON m.member_id = i.member_id
WHERE p.status = 'Paid'
GROUP BY m.member_id, m.first_name, m.last_name HAVING count(DISTINCT p.method) = 1
"""


def partial_invoices_paid(spark: SparkSession, source: Source) -> DataFrame:
    """Partial invoices with the amount paid so far and the stored balance."""
    t = Tables.of(spark, source)
    i = t.invoices.where(F.col("status") == "Partial").select("invoice_id", "invoice_number", "total", "balance")
    return i.join(paid_per_invoice(t), "invoice_id", "left").select(
        "invoice_number", "total", _zero("paid").alias("paid"), "balance")


PARTIAL_INVOICES_PAID_SQL = """
SELECT i.invoice_number, i.total,
       CAST(coalesce((SELECT sum(p.amount) FROM (SELECT DISTINCT * FROM payments) p
                      WHERE p.invoice_id = i.invoice_id AND p.status = 'Paid'), 0) AS DECIMAL(20,2)) AS paid,
       i.balance
FROM invoices i WHERE i.status = 'Partial'
"""


def monthly_income_cumulative(spark: SparkSession, source: Source, year: int = 2026) -> DataFrame:
    """Paid amount per month of one year and the running total from January.

    The running total is a window over at most twelve aggregated rows.
    """
    t = Tables.of(spark, source)
    per_month = _paid_in_year(t, year).groupBy(F.month("paid_at").alias("month")).agg(
        F.sum("amount").alias("income"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select("month", F.col("income").cast("decimal(20,2)"),
                            F.sum("income").over(running).cast("decimal(20,2)").alias("cumulative"))


MONTHLY_INCOME_CUMULATIVE_SQL = """
SELECT month, CAST(income AS DECIMAL(20,2)) AS income,
       CAST(sum(income) OVER (ORDER BY month) AS DECIMAL(20,2)) AS cumulative
FROM (SELECT CAST(month(paid_at) AS INTEGER) AS month, sum(amount) AS income
      FROM (SELECT DISTINCT * FROM payments) WHERE status = 'Paid' AND year(paid_at) = 2026 GROUP BY 1)
"""


def invoice_fee_and_paid(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Per invoice: the late fee it would owe on the business day and the amount paid on it."""
    t = Tables.of(spark, source)
    today = today_col(as_of)
    days = F.datediff(today, "due_on")
    periods = F.ceil(days.cast("decimal(10,0)") / F.lit(30))
    owes = ~F.col("status").isin("Paid", "Void") & (F.col("due_on") < today)
    fee = F.when(owes, money(F.col("balance") * F.lit(0.05).cast("decimal(3,2)") * periods, 12)).otherwise(
        F.lit(0).cast("decimal(12,2)"))
    i = t.invoices.select("invoice_id", "status", "due_on", "balance")
    return i.join(paid_per_invoice(t), "invoice_id", "left").select(
        "invoice_id", fee.alias("fee"), _zero("paid").alias("paid"))


INVOICE_FEE_AND_PAID_SQL = """
SELECT i.invoice_id,
  CAST(CASE WHEN i.status IN ('Paid', 'Void') OR i.due_on >= DATE '2026-06-15' THEN 0
       ELSE round(i.balance * 0.05 * CAST(ceil((DATE '2026-06-15' - i.due_on) / 30) AS INTEGER), 2) END
       AS DECIMAL(12,2)) AS fee,
  CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid
FROM invoices i LEFT JOIN (SELECT invoice_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments)
                           WHERE status = 'Paid' GROUP BY invoice_id) p USING (invoice_id)
"""
