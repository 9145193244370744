"""What members owe and were billed: statements, aged debts, and gaps in billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.functions.measures import paid_payments, paid_per_invoice
from deskflow.sources.tables import AS_OF, Source, Tables, today_col


def receivables_aging(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Open debt per member by days overdue, worked out from payments; a debt without due date isn't due yet."""
    t = Tables.of(spark, source)
    owed = (t.invoices.where(F.col("status") != "Void").select("invoice_id", "member_id", "total", "due_on")
            .join(paid_per_invoice(t), "invoice_id", "left")
            .select("member_id", (F.col("total") - F.coalesce("paid", F.lit(0))).alias("debt"),
                    F.coalesce(F.datediff(today_col(as_of), "due_on"), F.lit(0)).alias("late")).where(F.col("debt") > 0))
    late, money = F.col("late"), "decimal(20,2)"
    bands = {"not_due": late <= 0, "days_30": late.between(1, 30), "days_60": late.between(31, 60), "days_90": late.between(61, 90),
             "older": late > 90}
    return owed.groupBy("member_id").agg(
        *[F.sum(F.when(band, F.col("debt")).otherwise(F.lit(0))).cast(money).alias(name) for name, band in bands.items()],
        F.sum("debt").cast(money).alias("total"))


RECEIVABLES_AGING_SQL = """
WITH p AS (SELECT invoice_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) WHERE status = 'Paid' GROUP BY 1),
d AS (SELECT i.member_id, i.total - coalesce(p.paid, 0) AS debt, coalesce(DATE '2026-06-15' - i.due_on, 0) AS late
      FROM invoices i LEFT JOIN p USING (invoice_id) WHERE i.status <> 'Void')
SELECT member_id, CAST(coalesce(sum(debt) FILTER (WHERE late <= 0), 0) AS DECIMAL(20,2)) AS not_due,
       CAST(coalesce(sum(debt) FILTER (WHERE late BETWEEN 1 AND 30), 0) AS DECIMAL(20,2)) AS days_30,
       CAST(coalesce(sum(debt) FILTER (WHERE late BETWEEN 31 AND 60), 0) AS DECIMAL(20,2)) AS days_60,
       CAST(coalesce(sum(debt) FILTER (WHERE late BETWEEN 61 AND 90), 0) AS DECIMAL(20,2)) AS days_90,
       CAST(coalesce(sum(debt) FILTER (WHERE late > 90), 0) AS DECIMAL(20,2)) AS older, CAST(sum(debt) AS DECIMAL(20,2)) AS total
FROM d WHERE debt > 0 GROUP BY member_id
"""


def billing_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Memberships and paid-for bookings that no invoice line bills, or several do."""
    t = Tables.of(spark, source)
    items = (t.memberships.where(F.col("status") != "Cancelled")
             .select(F.lit("Membership").alias("kind"), F.col("membership_id").alias("item_id"), "member_id")
             .unionByName(t.bookings.where(F.col("status").isin("Confirmed", "Completed") & (F.col("amount") > 0))
                          .select(F.lit("Booking").alias("kind"), F.col("booking_id").alias("item_id"), "member_id"))).distinct()
    bills = (t.invoices.where(F.col("status") != "Void").select(F.explode("lines").alias("l"))
             .where(F.col("l.concept_type").isin("Membership", "Booking") & F.col("l.ref_id").isNotNull())
             .groupBy(F.col("l.concept_type").alias("kind"), F.col("l.ref_id").alias("item_id"))
             .agg(F.count(F.lit(1)).alias("bills"), F.sum("l.amount").alias("billed")))
    count = F.coalesce("bills", F.lit(0)).cast("bigint")
    return items.join(bills, ["kind", "item_id"], "left").where(count != 1).select(
        "kind", "item_id", "member_id", F.when(count == 0, "unbilled").otherwise("billed twice").alias("problem"),
        count.alias("bills"), F.coalesce("billed", F.lit(0)).cast("decimal(20,2)").alias("billed"))


BILLING_RECONCILIATION_SQL = """
WITH i AS (SELECT DISTINCT 'Membership' AS kind, membership_id AS item_id, member_id FROM memberships WHERE status <> 'Cancelled'
           UNION ALL SELECT DISTINCT 'Booking', booking_id, member_id FROM bookings
           WHERE status IN ('Confirmed', 'Completed') AND amount > 0),
b AS (SELECT l.concept_type AS kind, l.ref_id AS item_id, count(*) AS bills, sum(l.amount) AS billed
      FROM (SELECT unnest(lines) AS l FROM invoices WHERE status <> 'Void') GROUP BY 1, 2)
SELECT kind, item_id, member_id, CASE WHEN bills IS NULL THEN 'unbilled' ELSE 'billed twice' END AS problem,
       coalesce(bills, 0) AS bills, CAST(coalesce(billed, 0) AS DECIMAL(20,2)) AS billed
FROM i LEFT JOIN b USING (kind, item_id) WHERE coalesce(bills, 0) <> 1
"""


def member_account_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Invoices and payments of every member in time order, with the balance after each.

    The balance is that of the months before plus a running sum within the
    month, so an account with very many entries is spread over its months.
    """
    t = Tables.of(spark, source)
    billed = t.invoices.where(F.col("status") != "Void").select(
        "member_id", F.lit("invoice").alias("kind"), F.col("invoice_id").alias("entry_id"),
        F.col("issued_on").cast("timestamp_ntz").alias("entry_at"), "total")
    paid = paid_payments(t).join(t.invoices.select("invoice_id", "member_id"), "invoice_id").select(
        "member_id", F.lit("payment").alias("kind"), F.col("payment_id").alias("entry_id"), F.col("paid_at").alias("entry_at"),
        (-F.col("amount")).alias("total"))
    entries = billed.unionByName(paid).withColumn("month", F.date_trunc("month", "entry_at"))
    before = Window.partitionBy("member_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (entries.groupBy("member_id", "month").agg(F.sum("total").alias("sum"))
              .select(F.col("member_id").alias("_member"), F.col("month").alias("_month"), F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start")))
    upto = Window.partitionBy("member_id", "month").orderBy("entry_at", "kind", "entry_id").rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("member_id").eqNullSafe(F.col("_member")) & F.col("month").eqNullSafe(F.col("_month"))
    return entries.withColumn("running", F.sum("total").over(upto)).join(months, same).select(
        "member_id", "kind", "entry_id", "entry_at", F.col("total").cast("decimal(10,2)").alias("amount"),
        (F.col("start") + F.col("running")).cast("decimal(20,2)").alias("balance"))


MEMBER_ACCOUNT_STATEMENT_SQL = """
WITH e AS (SELECT member_id, 'invoice' AS kind, invoice_id AS entry_id, CAST(issued_on AS TIMESTAMP) AS entry_at, total AS amount
           FROM invoices WHERE status <> 'Void'
           UNION ALL SELECT i.member_id, 'payment', p.payment_id, p.paid_at, -p.amount
           FROM (SELECT DISTINCT * FROM payments WHERE status = 'Paid') p JOIN invoices i USING (invoice_id))
SELECT member_id, kind, entry_id, entry_at, CAST(amount AS DECIMAL(10,2)) AS amount,
       CAST(sum(amount) OVER (PARTITION BY member_id ORDER BY entry_at NULLS FIRST, kind, entry_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(20,2)) AS balance
FROM e
"""


def membership_retention(spark: SparkSession, source: Source, as_of=AS_OF) -> DataFrame:
    """Members by the month they started in, and how many of them had a membership in each month since."""
    t = Tables.of(spark, source)
    plans = t.plan_types.select("plan_type_id", "duration_days")
    end = F.when(F.col("end_date").isNull() | (F.col("end_date") <= F.col("start_date")), F.date_add("start_date", F.col("duration_days"))).otherwise(F.col("end_date"))
    covered = (t.memberships.where(F.col("status") != "Cancelled").join(plans, "plan_type_id", "left")
               .select("member_id", "start_date", end.alias("end")).where(F.col("end") >= F.col("start_date")))
    first = lambda day: F.trunc(day, "month")
    last = F.trunc(today_col(as_of), "month")
    starts = covered.groupBy("member_id").agg(first(F.min("start_date")).alias("cohort")).where(F.col("cohort") <= last)
    # A membership without an end in sight adds no months after that of ``as_of``.
    until = F.least(first("end"), last)
    months = (covered.where(first("start_date") <= until)
              .select("member_id", F.explode(F.sequence(first("start_date"), until, F.expr("interval 1 month"))).alias("month")).distinct())
    retained = months.join(starts, "member_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("retained"))
    cohorts = starts.groupBy("cohort").agg(F.count(F.lit(1)).alias("members")).select(
        "cohort", "members", F.explode(F.sequence("cohort", last, F.expr("interval 1 month"))).alias("month"))
    kept = F.coalesce("retained", F.lit(0)).cast("bigint")
    return cohorts.join(retained, ["cohort", "month"], "left").select(
        "cohort", "month", "members", kept.alias("retained"),
        F.round(F.lit(100).cast("decimal(20,0)") * kept / F.col("members"), 2).cast("decimal(5,2)").alias("rate"))


MEMBERSHIP_RETENTION_SQL = """
WITH c AS (SELECT member_id, start_date, CASE WHEN end_date IS NULL OR end_date <= start_date
             THEN start_date + p.duration_days ELSE end_date END AS e
           FROM memberships x LEFT JOIN plan_types p USING (plan_type_id) WHERE status <> 'Cancelled'),
v AS (SELECT * FROM c WHERE e >= start_date),
s AS (SELECT member_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort FROM v GROUP BY 1),
m AS (SELECT CAST(unnest(generate_series(DATE '2000-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
r AS (SELECT s.cohort, m.month, count(DISTINCT v.member_id) AS retained FROM v JOIN s USING (member_id)
      JOIN m ON v.start_date < m.month + INTERVAL 1 MONTH AND v.e >= m.month GROUP BY 1, 2)
SELECT n.cohort, m.month, n.members, coalesce(r.retained, 0) AS retained,
       CAST(round(CAST(100 AS DECIMAL(20,6)) * coalesce(r.retained, 0) / n.members, 2) AS DECIMAL(5,2)) AS rate
FROM (SELECT cohort, count(*) AS members FROM s GROUP BY 1) n JOIN m ON m.month >= n.cohort
LEFT JOIN r ON r.cohort = n.cohort AND r.month = m.month
"""
