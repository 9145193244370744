"""Enrollment, reactions to invoices, audit rows and planned deletions, on small made-up rows."""

import datetime as dt

from deskflow.jobs.changes import audit_change_log, audit_rows, invoice_reactions, membership_state_from_invoices
from deskflow.jobs.enrollment import UPLOADS, bulk_employee_enrollment
from deskflow.jobs.quality import delete_planner, duplicate_key_check
from deskflow.plans.bookings import member_bookings_by_status
from deskflow.plans.members import member_directory, member_measures
from deskflow.sources.schema import struct_of
from deskflow.sources.tables import Tables
from tests.conftest import data_dir


def frame(spark, table, *rows):
    """Rows of a declared table; columns not given are null."""
    schema = struct_of(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_enrollment_is_all_or_nothing(spark, scratch):
    source = {"members": frame(spark, "members", {"member_id": 7, "national_id": "N1", "email": "a@x.test"}),
              "companies": frame(spark, "companies", {"company_id": 1}), "memberships": frame(spark, "memberships"),
              "plan_types": frame(spark, "plan_types", {"plan_type_id": 2, "duration_days": 30})}
    lists = [(1, 1, 2, " N2 , Ann,Lee,ann@x.test; N3,Bo,Ray,bo@x.test;"), (2, 1, 2, "n2,Ann,Lee,other@x.test"),
             (3, 1, 2, "N4,Cy,Fox,cy@x.test;N5,Di"), (4, 1, 2, "n1,Al,Roe,al@x.test"), (5, 9, 2, "N6,Ed,Orr,ed@x.test"),
             (6, 1, 2, "N7,Flo,Poe,flo@x.test;N7,Flo,Poe,f@x.test"), (7, 1, 2, " ; "), (8, 1, 2, "N4,Cy,Fox,cy@x.test")]
    uploads = spark.createDataFrame([(*x, None) for x in lists], UPLOADS)
    got = {r.upload_id: r for r in bulk_employee_enrollment(spark, source, out=scratch, uploads=uploads).collect()}
    assert {k: r.reason for k, r in got.items()} == {
        1: None, 2: "listed in an earlier upload", 3: "wrong number of fields", 4: "national id already registered",
        5: "unknown company", 6: "national id repeated in upload", 7: "empty list", 8: None}
    assert got[3].first_bad_line == 2 and got[1].new_members == 2
    members = spark.read.parquet(f"{scratch}/members.parquet").collect()
    assert sorted((m.member_id, m.national_id) for m in members) == [(7, "N1"), (8, "N2"), (9, "N3"), (10, "N4")]


def test_invoices_move_only_fitting_memberships(spark):
    states = ["Active", "Expired", "Suspended", "Cancelled"]
    source = Tables(spark, {
        "memberships": frame(spark, "memberships", *[{"membership_id": i + 10 * k, "status": s} for k in (1, 2) for i, s in enumerate(states)]),
        "bookings": frame(spark, "bookings", {"booking_id": 5, "status": "Pending"}, {"booking_id": 6, "status": "Cancelled"})})
    ids = [i + 10 * k for k in (1, 2) for i in range(4)]
    before = frame(spark, "invoices", *[{"invoice_id": i, "status": "Pending"} for i in [*ids, 1, 2]])
    after = frame(spark, "invoices", *[{"invoice_id": i, "membership_id": i, "status": "Paid" if i < 20 else "Overdue"} for i in ids],
                  {"invoice_id": 1, "booking_id": 5, "status": "Paid"}, {"invoice_id": 2, "booking_id": 6, "status": "Paid"})
    got = sorted((r.row_id, r.old_status, r.new_status) for r in invoice_reactions(before, after, source).collect())
    assert got == [(5, "Pending", "Confirmed"), (11, "Expired", "Active"), (12, "Suspended", "Active"), (20, "Active", "Suspended")]


def test_each_kind_of_audit_row(spark):
    at = dt.datetime(2026, 6, 1, 9)

    def state(plan, booking, payment, left):
        return Tables(spark, {
            "memberships": frame(spark, "memberships", {"membership_id": 1, "member_id": 3, "plan_type_id": plan}),
            "bookings": frame(spark, "bookings", {"booking_id": 1, "member_id": 3, "status": booking}),
            "payments": frame(spark, "payments", {"payment_id": 1, "invoice_id": 1, "status": payment}),
            "invoices": frame(spark, "invoices", {"invoice_id": 1, "member_id": 3}),
            "access_log": frame(spark, "access_log", {"access_id": 1, "member_id": 3, "exited_at": left})})

    before, after = state(1, "Pending", "Paid", None), state(2, "Cancelled", "Cancelled", at)
    kinds = {"plan changed", "booking cancelled", "payment cancelled", "exit recorded"}
    assert {(r.change, r.member_id) for r in audit_rows(before, after).collect()} == {(k, 3) for k in kinds}
    assert audit_rows(after, after).count() == 0
    given = audit_change_log(spark, data_dir("sf0.01"), actor="night shift").select("change", "changed_by").distinct().collect()
    assert {tuple(r) for r in given} == {(k, "night shift") for k in kinds}
    assert audit_change_log(spark, data_dir("sf0.001")).where("changed_by = current_user()").count() > 0
    assert membership_state_from_invoices(spark, data_dir("sf0.01")).count() > 0


def test_exits_come_from_visits_that_were_open(spark, scratch, capsys):
    at = dt.datetime(2026, 6, 1, 9)
    tables = ("memberships", "bookings", "payments", "invoices")
    for state, left in {"before": [None, None, None, at, at], "after": [at, at, None, at, None]}.items():
        visits = [{"access_id": i, "member_id": 3, "exited_at": x} for i, x in zip([1, 1, 2, 3, 4], left)]  # the first comes twice
        for table, rows in ({t: [] for t in tables} | {"access_log": visits}).items():
            frame(spark, table, *rows).write.parquet(f"{scratch}/{state}/{table}.parquet")
    rows = audit_rows(Tables(spark, f"{scratch}/before"), Tables(spark, f"{scratch}/after"))
    rows.explain("formatted")  # other visits are left out where the logs are read, not after all have been grouped and sorted
    read = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line and "exited_at" in line]
    assert len(read) == 2 and "IsNull(exited_at)" in read[0] and "IsNotNull(exited_at)" in read[1]
    assert [(r.change, r.row_id, r.old_value, r.new_value) for r in rows.collect()] == [("exit recorded", 1, None, str(at))]


def test_bookings_of_a_member_with_one_status(spark):
    source = {n: frame(spark, n) for n in ("memberships", "plan_types", "invoices", "access_log")} | {
        "members": frame(spark, "members", {"member_id": 1}, {"member_id": 2}),
        "bookings": frame(spark, "bookings", *[{"booking_id": i, "member_id": 1, "status": s} for i, s in enumerate(["Pending", "Pending", "Cancelled", None])])}
    counts = lambda status: {r.member_id: r.bookings for r in member_measures(spark, source, booking_status=status).collect()}
    assert counts(None) == {1: 4, 2: 0} and counts("Pending") == {1: 2, 2: 0} and counts("No show") == {1: 0, 2: 0}


def test_delete_rules(spark):
    ahead = dt.datetime(2026, 7, 1, 9)
    source = {n: frame(spark, n) for n in ("companies", "service_orders", "access_log", "plan_types")} | {
        "members": frame(spark, "members", {"member_id": 1}, {"member_id": 2, "badges": [(1, "QR", "c", True, None)]}),
        "memberships": frame(spark, "memberships", {"membership_id": 1, "member_id": 1}, {"membership_id": 2, "member_id": 9}),
        "bookings": frame(spark, "bookings", {"booking_id": 1, "member_id": 1, "status": "Pending", "start_at": ahead}),
        "spaces": frame(spark, "spaces"), "payments": frame(spark, "payments", {"payment_id": 1, "invoice_id": 1}),
        "invoices": frame(spark, "invoices", {"invoice_id": 1, "membership_id": 2})}
    wanted = [("members", 1), ("members", 2), ("members", 3), ("memberships", 1), ("memberships", 2), ("payments", 1), ("invoices", 1)]
    plan = delete_planner(spark, source, spark.createDataFrame(wanted, "table_name string, row_id bigint"))
    got = {(r.table_name, r.row_id): (r.verdict, r.blocked_by, r.set_null, r.cascade) for r in plan.collect()}
    assert got == {
        ("members", 1): ("refuse", ["bookings.member_id", "memberships.member_id"], 0, 0), ("members", 2): ("delete", [], 0, 1),
        ("members", 3): ("unknown", [], 0, 0), ("memberships", 1): ("refuse", ["upcoming bookings"], 0, 0),
        ("memberships", 2): ("delete", [], 1, 0), ("payments", 1): ("refuse", ["payments are kept"], 0, 0),
        ("invoices", 1): ("refuse", ["payments.invoice_id"], 0, 0)}
    assert delete_planner(spark, data_dir("sf0.001")).count() > 0


def test_keys_collide_under_any_accent(spark):
    emails = ["miloš@x.test", "Milos@x.test ", "milan@x.test", "ørsted@x.test", None, None]
    source = {t: frame(spark, t) for t in ("companies", "spaces", "invoices", "plan_types")} | {
        "members": frame(spark, "members", *[{"member_id": i, "national_id": str(i), "email": e} for i, e in enumerate(emails)])}
    got = [(r.key_column, r.key_value, r.copies) for r in duplicate_key_check(spark, source).collect()]
    assert got == [("email", "milos@x.test", 2)]


def test_lists_with_a_filter(spark):
    source = {"companies": frame(spark, "companies", {"company_id": 1, "name": "One"}),
              "members": frame(spark, "members", *[{"member_id": i, "company_id": c} for i, c in enumerate([1, 2, None])]),
              "bookings": frame(spark, "bookings", *[{"booking_id": i, "member_id": 5, "status": s} for i, s in enumerate(["Pending", "Pending", "Cancelled"])])}
    listed = lambda **of: [(r.member_id, r.company_name) for r in member_directory(spark, source, **of).orderBy("member_id").collect()]
    assert listed() == [(0, "One"), (1, None), (2, None)]
    assert listed(company_id=1) == [(0, "One")] and listed(company_id=2) == []
    assert [tuple(r) for r in member_bookings_by_status(spark, source, status="Pending").collect()] == [(5, "Pending", 2)]
    assert member_bookings_by_status(spark, source, status="").count() == 2
