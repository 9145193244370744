"""Bulk enrollment of companies' employees from uploaded delimited lists.

An upload is one text, ``national_id,first_name,last_name,email`` per employee,
employees separated by ';'.  Every employee becomes a new member of the
uploading company with a new Active membership of the chosen plan from the
business day on.  An upload is all or nothing: one bad entry rejects it whole,
and the report names the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.columns import fold_text
from deskflow.operators.sequencing import sequence_number
from deskflow.sinks import write_table
from deskflow.sources.tables import AS_OF, Source, Tables, now_col, today_col

FIELDS = ("national_id", "first_name", "last_name", "email")
UPLOADS = "upload_id bigint, company_id bigint, plan_type_id bigint, employees string, uploaded_at timestamp_ntz"


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """One row per employee listed: the upload, the place in it from 1, the trimmed fields and a problem or null."""
    entries = uploads.select("upload_id", "company_id", "plan_type_id", F.posexplode(F.split("employees", ";")).alias("pos", "entry"))
    parts = F.split("entry", ",")
    rows = entries.where(F.trim("entry") != "").select(
        "upload_id", "company_id", "plan_type_id", (F.col("pos") + 1).alias("line_no"), F.size(parts).alias("n"),
        *[F.trim(F.get(parts, i)).alias(name) for i, name in enumerate(FIELDS)])
    empty = F.greatest(*[F.coalesce(F.length(c), F.lit(0)) == 0 for c in FIELDS])
    return rows.withColumn("problem", F.when(F.col("n") != len(FIELDS), "wrong number of fields").when(empty, "empty field")).drop("n")


def bulk_employee_enrollment(spark: SparkSession, source: Source, as_of=AS_OF, out: str | None = None,
                             uploads: DataFrame | None = None) -> DataFrame:
    """Verdict per upload: accepted or the reason, the first bad entry, and the members it adds.

    People are compared by national id and by e-mail, ignoring case and
    accents.  Someone who is a member already, or is listed twice, is a bad
    entry; so is someone listed in an earlier upload that has no fault of its own.
    """
    t = Tables.of(spark, source)
    if uploads is None:
        uploads = spark.read.schema(UPLOADS).parquet(t.path("employee_uploads"))
    uploads = uploads.dropDuplicates(["upload_id"]).checkpoint(eager=True)
    people = parse_uploads(uploads).withColumns({"nid": fold_text("national_id"), "mail": fold_text("email")})
    for key, column, what in (("nid", "national_id", "national id"), ("mail", "email", "email")):
        members = t.members.select(fold_text(column).alias(key)).distinct().withColumn("member", F.lit(True))
        twice = people.groupBy("upload_id", key).agg(F.count(F.lit(1)).alias("times")).where("times > 1")
        people = (people.join(members, key, "left").join(twice, ["upload_id", key], "left")
                  .withColumn("problem", F.coalesce("problem", F.when(F.col("member"), f"{what} already registered"),
                                                    F.when(F.col("times") > 1, f"{what} repeated in upload")))
                  .drop("member", "times"))
    companies = t.companies.select("company_id", F.lit(True).alias("company"))
    plans = t.plan_types.select("plan_type_id", "duration_days")
    people = (people.join(companies, "company_id", "left").join(plans, "plan_type_id", "left")
              .withColumn("refused", F.when(F.col("company").isNull(), "unknown company")
                          .when(F.col("duration_days").isNull(), "unknown plan")).drop("company").checkpoint(eager=True))
    faulty = people.where("problem is not null or refused is not null").select("upload_id").distinct()
    sound = people.join(faulty, "upload_id", "left_anti")
    for key in ("nid", "mail"):
        first = sound.groupBy(key).agg(F.min("upload_id").alias("first_upload"))
        people = people.join(first, key, "left").withColumn("problem", F.coalesce("problem", F.when(
            F.col("first_upload") < F.col("upload_id"), "listed in an earlier upload"))).drop("first_upload")
    people = people.checkpoint(eager=True)
    verdict = people.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("listed"), F.first("refused").alias("refused"),
        F.min(F.when(F.col("problem").isNotNull(), F.struct("line_no", "problem"))).alias("bad"))
    reason = F.when(F.col("listed").isNull(), "empty list").otherwise(F.coalesce("refused", "bad.problem"))
    report = uploads.select("upload_id", "company_id").join(verdict, "upload_id", "left").select(
        "upload_id", "company_id", F.coalesce("listed", F.lit(0)).alias("lines"), reason.isNull().alias("accepted"),
        reason.alias("reason"), F.col("bad.line_no").alias("first_bad_line"),
        F.when(reason.isNull(), F.col("listed")).otherwise(0).alias("new_members"))
    if out:
        accepted = people.join(report.where("accepted").select("upload_id"), "upload_id", "left_semi")
        new = sequence_number(accepted, ["upload_id", "line_no"], name="number").checkpoint(eager=True)
        last = lambda table, key: table.select(F.coalesce(F.max(key), F.lit(0))).scalar()
        member_id = (last(t.members, "member_id") + F.col("number")).alias("member_id")
        members = new.select(
            member_id, "national_id", "first_name", "last_name", F.lit(None).cast("date").alias("birth_date"),
            F.lit(None).cast("string").alias("phone"), "email", "company_id", today_col(as_of).alias("registered_on"),
            F.lit(None).cast("timestamp_ntz").alias("last_access_at"), F.lit("Active").alias("status"),
            F.array().cast(t.members.schema["badges"].dataType).alias("badges"))
        memberships = new.select(
            (last(t.memberships, "membership_id") + F.col("number")).alias("membership_id"), member_id, "plan_type_id",
            today_col(as_of).alias("start_date"), F.date_add(today_col(as_of), F.col("duration_days")).alias("end_date"),
            F.lit("Active").alias("status"), now_col(as_of).alias("created_at"))
        write_table(t.members.unionByName(members), out, "members")
        write_table(t.memberships.unionByName(memberships), out, "memberships")
    return report


EXTRA_QUERIES = ("bulk_employee_enrollment",)
