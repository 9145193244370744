"""Data quality: duplicate keys, dangling references, rule violations, the raw-table load, delete planning.

Every check is a set operation over whole tables: grouped counts for
duplicates, anti-joins for dangling references, filters for rules.  Output
rows name the table, the rule and the offending row's id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import fold_text
from deskflow.sinks import write_table
from deskflow.sources.schema import REDELIVERED, ROW_ID, SCHEMAS, STATUS_COLUMN, STATUS_VALUES, struct_of
from deskflow.sources.tables import AS_OF, Source, Tables, now_col

# Declared unique keys: (table, column, compare as text under the source's collation).
UNIQUE_KEYS = [
    ("companies", "company_id", False), ("companies", "tax_code", True),
    ("members", "member_id", False), ("members", "national_id", True), ("members", "email", True),
    ("members", "badges.code", True),
    ("spaces", "space_id", False), ("spaces", "code", True),
    ("invoices", "invoice_id", False), ("invoices", "invoice_number", True),
    ("plan_types", "plan_type_id", False), ("plan_types", "name", True),
]

# References: (table, column, target table, target column).
REFERENCES = [
    ("members", "company_id", "companies", "company_id"),
    ("invoices", "company_id", "companies", "company_id"),
    ("memberships", "member_id", "members", "member_id"),
    ("bookings", "member_id", "members", "member_id"),
    ("service_orders", "member_id", "members", "member_id"),
    ("invoices", "member_id", "members", "member_id"),
    ("access_log", "member_id", "members", "member_id"),
    ("app_requests", "member_id", "members", "member_id"),
    ("memberships", "plan_type_id", "plan_types", "plan_type_id"),
    ("app_requests", "plan_type_id", "plan_types", "plan_type_id"),
    ("bookings", "space_id", "spaces", "space_id"),
    ("app_requests", "space_id", "spaces", "space_id"),
    ("service_orders", "booking_id", "bookings", "booking_id"),
    ("invoices", "booking_id", "bookings", "booking_id"),
    ("access_log", "booking_id", "bookings", "booking_id"),
    ("app_requests", "booking_id", "bookings", "booking_id"),
    ("invoices", "membership_id", "memberships", "membership_id"),
    ("access_log", "membership_id", "memberships", "membership_id"),
    ("payments", "invoice_id", "invoices", "invoice_id"),
    ("access_log", "badge_id", "badges", "badge_id"),
]

# What deleting a row of the target table does to rows that point at it.
DELETE_RULES = [
    ("members", "memberships", "member_id", "refuse"),
    ("members", "bookings", "member_id", "refuse"),
    ("members", "service_orders", "member_id", "refuse"),
    ("members", "invoices", "member_id", "refuse"),
    ("members", "access_log", "member_id", "set null"),
    ("companies", "members", "company_id", "set null"),
    ("companies", "invoices", "company_id", "set null"),
    ("spaces", "bookings", "space_id", "refuse"),
    ("memberships", "invoices", "membership_id", "set null"),
    ("memberships", "access_log", "membership_id", "set null"),
    ("bookings", "service_orders", "booking_id", "set null"),
    ("bookings", "invoices", "booking_id", "set null"),
    ("bookings", "access_log", "booking_id", "set null"),
    ("invoices", "payments", "invoice_id", "refuse"),
]

# Lists that belong to their row and go with it.
OWNED_LISTS = [("members", "badges"), ("spaces", "opening_hours"), ("invoices", "lines")]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _badges(t: Tables) -> DataFrame:
    return t.members.select("member_id", F.explode("badges").alias("b")).select(
        "member_id", F.col("b.badge_id").alias("badge_id"), F.col("b.code").alias("code"))


def duplicate_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Values of declared unique keys held by two or more distinct rows.

    Text keys compare ignoring case, accents and trailing blanks, under
    Spark's Unicode collation; ``key_value`` is the plainest spelling.  Distinct
    rows are told apart by a 64-bit hash of the whole row, so identical
    copies count once.
    """
    t = Tables.of(spark, source)
    parts = []
    for table, column, text in UNIQUE_KEYS:
        df = t.table(table)
        row = F.xxhash64(*[F.col(c) for c in df.columns])
        if column == "badges.code":
            vals = df.select(row.alias("__row"), F.explode("badges.code").alias("__v"))
        else:
            vals = df.select(row.alias("__row"), F.col(column).alias("__v"))
        spelt = fold_text(F.col("__v")) if text else F.col("__v").cast("string")
        key = F.collate(spelt, "UNICODE_CI_AI_RTRIM") if text else spelt
        counted = (vals.where(F.col("__v").isNotNull()).groupBy(key.alias("__key"), "__row").agg(F.min(spelt).alias("key_value"))
                   .groupBy("__key").agg(F.min("key_value").alias("key_value"), F.count(F.lit(1)).alias("copies"))
                   .where(F.col("copies") > 1))
        parts.append(counted.select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"),
                                    "key_value", "copies"))
    return _union(parts)


def orphan_reference_check(spark: SparkSession, source: Source) -> DataFrame:
    """Rows whose non-null reference points to no existing row of the target table."""
    t = Tables.of(spark, source)
    parts = []
    for table, column, target, target_col in REFERENCES:
        refs = t.table(table).where(F.col(column).isNotNull()).select(
            F.col(ROW_ID[table]).alias("row_id"), F.col(column).alias("missing_value"))
        keys = _badges(t).select("badge_id") if target == "badges" else t.table(target).select(target_col)
        keys = keys.where(F.col(keys.columns[0]).isNotNull()).select(F.col(keys.columns[0]).alias("missing_value"))
        dangling = refs.join(keys, "missing_value", "left_anti").distinct()
        parts.append(dangling.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                     "row_id", "missing_value"))
    return _union(parts)


def _rule_rows(t: Tables) -> list[tuple[str, str, DataFrame]]:
    rules = [
        ("memberships", "membership_dates", F.col("end_date").isNull() | (F.col("end_date") < F.col("start_date"))),
        ("bookings", "booking_dates", F.col("end_at") <= F.col("start_at")),
        ("bookings", "booking_attendees", F.col("attendees") <= 0),
        ("spaces", "space_capacity", F.col("capacity") <= 0),
        ("payments", "payment_amount", F.col("amount") <= 0),
        ("plan_types", "plan_price", (F.col("price") < 0) | (F.col("duration_days") <= 0)),
        ("service_orders", "service_price", F.col("unit_price") < 0),
        ("access_log", "access_exit", F.col("exited_at") < F.col("entered_at")),
    ]
    for table, col in STATUS_COLUMN.items():
        rules.append((table, "status_value", ~F.col(col).isin(*STATUS_VALUES[table])))
    return [(table, rule, t.table(table).where(cond).select(F.col(ROW_ID[table]).alias("row_id")))
            for table, rule, cond in rules]


def check_rule_violations(spark: SparkSession, source: Source, out: str | None = None) -> DataFrame:
    """Every row breaking a declared check, allowed-value or date-order rule, once per (table, rule, row)."""
    t = Tables.of(spark, source)
    report = _union([rows.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "row_id").distinct()
                     for table, rule, rows in _rule_rows(t)])
    if out:
        write_table(report, out, "quarantine")
    return report


CHECK_RULE_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'memberships' AS table_name, 'membership_dates' AS rule, membership_id AS row_id FROM memberships
    WHERE end_date IS NULL OR end_date < start_date
  UNION ALL SELECT 'bookings', 'booking_dates', booking_id FROM bookings WHERE end_at <= start_at
  UNION ALL SELECT 'bookings', 'booking_attendees', booking_id FROM bookings WHERE attendees <= 0
  UNION ALL SELECT 'spaces', 'space_capacity', space_id FROM spaces WHERE capacity <= 0
  UNION ALL SELECT 'payments', 'payment_amount', payment_id FROM payments WHERE amount <= 0
  UNION ALL SELECT 'plan_types', 'plan_price', plan_type_id FROM plan_types WHERE price < 0 OR duration_days <= 0
  UNION ALL SELECT 'service_orders', 'service_price', order_id FROM service_orders WHERE unit_price < 0
  UNION ALL SELECT 'access_log', 'access_exit', access_id FROM access_log WHERE exited_at < entered_at
  UNION ALL SELECT 'members', 'status_value', member_id FROM members WHERE status NOT IN ('Active', 'Inactive')
  UNION ALL SELECT 'memberships', 'status_value', membership_id FROM memberships
    WHERE status NOT IN ('Active', 'Suspended', 'Expired', 'Cancelled')
  UNION ALL SELECT 'spaces', 'status_value', space_id FROM spaces WHERE status NOT IN ('Available', 'Maintenance', 'Inactive')
  UNION ALL SELECT 'bookings', 'status_value', booking_id FROM bookings
    WHERE status NOT IN ('Pending', 'Confirmed', 'Cancelled', 'Completed', 'No show')
  UNION ALL SELECT 'service_orders', 'status_value', order_id FROM service_orders
    WHERE status NOT IN ('Active', 'Finished', 'Blocked')
  UNION ALL SELECT 'invoices', 'status_value', invoice_id FROM invoices
    WHERE status NOT IN ('Pending', 'Partial', 'Paid', 'Void', 'Overdue')
  UNION ALL SELECT 'payments', 'status_value', payment_id FROM payments WHERE status NOT IN ('Paid', 'Pending', 'Cancelled'))
"""


def _check_file_schema(spark: SparkSession, t: Tables, name: str) -> None:
    """Fail when the file lacks a declared column."""
    found = set(spark.read.parquet(t.path(name)).columns)
    missing = [f.name for f in struct_of(name).fields if f.name not in found]
    if missing:
        raise ValueError(f"{name}: file lacks declared columns {missing}")


def ingest_raw_tables(spark: SparkSession, source: Source, out: str | None = None) -> DataFrame:
    """Load the twelve raw tables: drop re-delivered copies, quarantine rule breakers, report counts.

    With ``out``, clean tables (each id once, no quarantined row) and the
    quarantine are written there; re-running on the same files writes the
    same tables and report.
    """
    t = Tables.of(spark, source)
    if not isinstance(t.source, dict):
        for name in SCHEMAS:
            _check_file_schema(spark, t, name)
    bad = check_rule_violations(spark, t)
    quarantined = bad.select("table_name", "row_id").distinct().groupBy("table_name").agg(
        F.count(F.lit(1)).alias("quarantined"))
    counts = _union([t.table(name).agg(F.count(F.lit(1)).alias("rows_read"),
                                       F.count_distinct(ROW_ID[name]).alias("ids"))
                     .select(F.lit(name).alias("table_name"), "rows_read", "ids") for name in SCHEMAS])
    report = counts.join(quarantined, "table_name", "left").select(
        "table_name", "rows_read", (F.col("rows_read") - F.col("ids")).alias("duplicates_dropped"),
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
        (F.col("ids") - F.coalesce("quarantined", F.lit(0))).cast("bigint").alias("kept"))
    if out:
        bad_ids = bad.select("table_name", "row_id").distinct().checkpoint(eager=True)
        for name in SCHEMAS:
            df = t.table(name)
            if name in REDELIVERED:
                df = df.dropDuplicates([ROW_ID[name]])
            drop = bad_ids.where(F.col("table_name") == name).select(F.col("row_id").alias(ROW_ID[name]))
            write_table(df.join(drop, ROW_ID[name], "left_anti"), out, name)
        write_table(bad, out, "quarantine")
        write_table(report, out, "load_report")
    return report


INGEST_RAW_TABLES_SQL = """
WITH q AS (SELECT table_name, count(DISTINCT row_id) AS quarantined FROM (""" + CHECK_RULE_VIOLATIONS_SQL + """)
           GROUP BY table_name),
c AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_read, count(DISTINCT {ROW_ID[name]}) AS ids FROM {name}"
    for name in SCHEMAS) + """)
SELECT c.table_name, c.rows_read, c.rows_read - c.ids AS duplicates_dropped,
       coalesce(q.quarantined, 0) AS quarantined, c.ids - coalesce(q.quarantined, 0) AS kept
FROM c LEFT JOIN q USING (table_name)
"""


def requested_deletes(t: Tables) -> DataFrame:
    """(table_name, row_id) of every row that ``delete_requests`` names, once."""
    tables = ("companies", "members", "memberships", "spaces", "bookings", "invoices", "payments")
    requests = t.spark.read.schema(", ".join(f"{ROW_ID[n]} bigint" for n in tables)).parquet(t.path("delete_requests"))
    named = F.array(*[F.struct(F.lit(n).alias("table_name"), F.col(ROW_ID[n]).alias("row_id")) for n in tables])
    return requests.select(F.explode(named).alias("r")).select("r.*").where(F.col("row_id").isNotNull()).distinct()


def delete_planner(spark: SparkSession, source: Source, targets: DataFrame | None = None, as_of=AS_OF) -> DataFrame:
    """Plan deletions under the source's delete rules: refuse, set null or cascade.

    ``targets`` holds (table_name, row_id) rows to delete, by default those of
    ``delete_requests``.  One row per target: the verdict ('delete', 'refuse'
    or 'unknown'), what blocks it, and how many dependent rows would be set to
    null or go with it.  Payments are never deleted, nor is a membership whose
    member has a booking ahead.  Only dependents of the rows to delete are counted.
    """
    t = Tables.of(spark, source)
    targets = (requested_deletes(t) if targets is None else targets.distinct()).checkpoint(eager=True)
    deps = []

    def wanted(table: str, rows: DataFrame) -> DataFrame:
        return rows.join(targets.where(F.col("table_name") == table).select("row_id"), "row_id", "left_semi")

    def depend(rows: DataFrame, table: str, ref: str, rule: str):
        deps.append(rows.select(F.lit(table).alias("table_name"), "row_id", F.lit(ref).alias("ref"), F.lit(rule).alias("rule"), "n"))

    for target, dep_table, dep_col, rule in DELETE_RULES:
        rows = t.table(dep_table).where(F.col(dep_col).isNotNull()).select(F.col(dep_col).alias("row_id"), ROW_ID[dep_table])
        rows = wanted(target, rows)
        rows = rows.distinct() if dep_table in REDELIVERED else rows
        depend(rows.groupBy("row_id").agg(F.count(F.lit(1)).alias("n")), target, f"{dep_table}.{dep_col}", rule)
    for table, column in OWNED_LISTS:
        lists = t.table(table).where(F.size(column) > 0).select(F.col(ROW_ID[table]).alias("row_id"), F.size(column).cast("long").alias("n"))
        depend(wanted(table, lists), table, f"{table}.{column}", "cascade")
    ahead = t.bookings.where(F.col("status").isin("Pending", "Confirmed") & (F.col("start_at") > now_col(as_of))).select("member_id")
    memberships = wanted("memberships", t.memberships.select(F.col("membership_id").alias("row_id"), "member_id"))
    depend(memberships.join(ahead, "member_id", "left_semi").withColumn("n", F.lit(1).cast("long")), "memberships", "upcoming bookings", "refuse")
    depend(wanted("payments", t.payments.select(F.col("payment_id").alias("row_id"))).distinct().withColumn("n", F.lit(1).cast("long")), "payments", "payments are kept", "refuse")
    known = _union([t.table(n).select(F.lit(n).alias("table_name"), F.col(ROW_ID[n]).alias("row_id"))
                    for n in ("companies", "members", "memberships", "spaces", "bookings", "invoices", "payments")])
    known = targets.join(known, ["table_name", "row_id"], "left_semi").withColumn("known", F.lit(True))
    hits = targets.join(known, ["table_name", "row_id"], "left").join(_union(deps), ["table_name", "row_id"], "left")
    total = lambda rule: F.coalesce(F.sum(F.when(F.col("rule") == rule, F.col("n"))), F.lit(0)).cast("bigint").alias(rule.replace(" ", "_"))
    plan = hits.groupBy("table_name", "row_id", "known").agg(
        F.array_sort(F.collect_set(F.when(F.col("rule") == "refuse", F.col("ref")))).alias("blocked_by"), total("set null"), total("cascade"))
    verdict = F.when(F.col("known").isNull(), "unknown").when(F.size("blocked_by") > 0, "refuse").otherwise("delete")
    return plan.select("table_name", "row_id", verdict.alias("verdict"), "blocked_by", "set_null", "cascade")


EXTRA_QUERIES = ("delete_planner",)


def _orphan_sql(table: str, column: str, target: str, target_col: str) -> str:
    keys = ("(SELECT unnest(badges).badge_id AS badge_id FROM members)" if target == "badges" else target)
    return (f"SELECT DISTINCT '{table}' AS table_name, '{column}' AS column_name, x.{ROW_ID[table]} AS row_id, "
            f"x.{column} AS missing_value FROM {table} x WHERE x.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {keys} k WHERE k.{target_col} = x.{column})")


ORPHAN_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(_orphan_sql(*ref) for ref in REFERENCES)
