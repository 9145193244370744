"""Presence and use of spaces on small made-up rows: nights, open visits, overlaps, and hours outside opening time."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from deskflow.operators.coverage import DAY, HOUR, covered
from deskflow.plans.presence import peak_presence, space_attendance, space_occupancy_rate
from tests.test_state_changes import frame

AT = lambda day, hour=0, minute=0, second=0, micro=0: dt.datetime(2026, 6, day, hour, minute, second, micro)


def visits(spark, *rows):
    return frame(spark, "access_log", *[{"access_id": i, "member_id": m, "entered_at": s, "exited_at": e, "result": r}
                                        for i, m, s, e, r in rows])


def bookings(spark, *rows):
    return frame(spark, "bookings", *[{"booking_id": i, "space_id": p, "member_id": m, "start_at": s, "end_at": e, "status": status}
                                      for i, (p, m, s, e, status) in enumerate(rows)])


def spaces(spark, *hours):
    return frame(spark, "spaces", *[{"space_id": i, "opening_hours": None if h is None else [dict(zip(("weekday", "opens", "closes"), o)) for o in h]}
                                    for i, h in enumerate(hours, 1)])


def test_peak_presence(spark):
    log = visits(spark,
                 (1, 7, AT(1, 9), AT(1, 10, 30), "Allowed"), (1, 7, AT(1, 9), AT(1, 10, 30), "Allowed"),  # delivered twice
                 (2, None, AT(1, 10, 30), AT(1, 11), "Allowed"),  # enters as the other leaves
                 (3, 7, AT(1, 10, 45, 0, 5), AT(1, 10, 50), "Allowed"),
                 (4, 8, AT(2, 22), AT(4, 1), "Allowed"), (5, 8, AT(2, 23), AT(3, 0, 10), "Allowed"),  # past midnight
                 (6, 9, AT(5, 12), None, "Allowed"), (7, 9, AT(5, 13), AT(5, 8), "Allowed"),  # to the end of their day
                 (8, 9, AT(6, 12), AT(6, 12), "Allowed"), (9, 9, AT(7, 12), AT(7, 13), "Rejected"), (10, 9, None, None, "Allowed"))
    rows = {r["day"].day: (r["peak"], r["peak_at"]) for r in peak_presence(spark, {"access_log": log}).collect()}
    assert rows == {1: (2, AT(1, 10, 45, 0, 5)), 2: (2, AT(2, 23)), 3: (2, AT(3)), 4: (1, AT(4)), 5: (2, AT(5, 13))}


def test_peak_equals_a_count_at_every_moment(spark, capsys):
    """Many visits that begin and end together, at midnight and on quarters of an hour too."""
    draw = random.Random(7)
    times = [(AT(1) + dt.timedelta(minutes=5 * draw.randrange(3 * 288)), draw.choice([0, 5, 15, 60, 240, 1500])) for _ in range(400)]
    times = [(start, start + dt.timedelta(minutes=m)) for start, m in times]
    report = peak_presence(spark, {"access_log": visits(spark, *[(i, None, *t, "Allowed") for i, t in enumerate(times)] * 2)})
    report.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out  # only moments near the peak are grouped and put in order
    inside = {}
    for at in {AT(day) for day in range(1, 7)} | {start for start, _ in times}:
        n = sum(start <= at < stop for start, stop in times)
        if n:
            inside.setdefault(at.date(), []).append((-n, at))
    assert {r["day"]: (-r["peak"], r["peak_at"]) for r in report.collect()} == {day: min(n) for day, n in inside.items()}


def test_attendance_counts_time_once(spark):
    held = bookings(spark, (1, 7, AT(1, 9), AT(1, 12), "Completed"), (1, 7, AT(1, 11), AT(1, 13), "Confirmed"),
                    (1, 8, AT(1, 9), AT(1, 10), "Completed"), (1, 7, AT(1, 9), AT(1, 10), "Cancelled"),
                    (1, 7, AT(14, 23), AT(15, 1), "Confirmed"), (9, 7, AT(1, 9), AT(1, 10), "Completed"),
                    (2, None, AT(1, 9), AT(1, 9, 20), "Completed"))
    log = visits(spark, (1, 7, AT(1, 9, 30), AT(1, 11, 30), "Allowed"), (2, 7, AT(1, 10), AT(1, 11), "Allowed"),
                 (3, 7, AT(1, 11, 15), AT(1, 11, 45), "Allowed"), (4, 8, AT(1, 10), None, "Allowed"), (5, None, AT(1, 9), None, "Allowed"))
    source = {"bookings": held, "access_log": log, "spaces": spaces(spark, [], [], [])}
    rows = {r["space_id"]: tuple(r)[1:] for r in space_attendance(spark, source).collect()}
    assert rows == {1: (3, 2, Decimal("6.00"), Decimal("3.00")), 2: (1, 0, Decimal("0.33"), Decimal("0.00")),
                    3: (0, 0, Decimal("0.00"), Decimal("0.00"))}


def test_attendance_past_midnight(spark):
    held = bookings(spark, (1, 7, AT(1, 22), AT(3, 2), "Completed"), (1, None, AT(1, 22), AT(3, 2), "Completed"), (1, 8, AT(2, 9), AT(2, 10), "Completed"))
    log = visits(spark, (1, 7, AT(1, 23), AT(2, 1), "Allowed"), (1, 7, AT(1, 23), AT(2, 1), "Allowed"),  # delivered twice
                 (2, 7, AT(2, 1), AT(2, 3), "Allowed"), (3, 7, AT(2, 23), None, "Allowed"), (4, None, AT(1, 23), AT(2, 10), "Allowed"))
    rows = space_attendance(spark, {"bookings": held, "access_log": log, "spaces": spaces(spark, [])}).collect()
    assert [tuple(r) for r in rows] == [(1, 3, 1, Decimal("57.00"), Decimal("5.00"))]


def test_covered_time_is_one_piece_until_a_gap(spark, capsys):
    times = spark.createDataFrame([(1, 0, 5), (1, 0, 5), (1, 0, 2), (1, 3, 7), (1, 7, 9), (1, 8, 8), (1, 9, None), (1, 11, 12),
                                   (2, DAY - HOUR - 1, DAY + 1), (None, 2, 3)], "k int, start long, stop long")
    by_day = covered(times, "k", every=24)
    by_day.explain()
    assert capsys.readouterr().out.count("Exchange") == 1  # intervals are shuffled once
    rows = [tuple(r) for r in by_day.collect()]
    assert len(rows) == 5
    assert set(rows) == {(1, 0, 0, 9), (1, 0, 11, 12), (2, 0, DAY - HOUR - 1, DAY), (2, DAY, DAY, DAY + 1), (None, 0, 2, 3)}
    assert covered(times, "k").count() == 6


def test_occupancy_within_opening_hours(spark):
    monday = [(2, "08:00:00", "12:00:00"), (2, "10:00:00", "18:00:00"), (3, "09:00:00", "09:00:00"), (None, "08:00:00", "20:00:00"), (4, None, "20:00:00")]
    held = bookings(spark, (1, 7, AT(1, 7), AT(1, 9), "Completed"), (1, 7, AT(1, 8, 30), AT(1, 9, 30), "Confirmed"),
                    (1, 7, AT(2, 9), AT(2, 12), "Confirmed"),  # closed on Tuesdays
                    (1, 7, AT(29, 17), dt.datetime(2026, 7, 6, 8, 0, 18), "Confirmed"), (1, 7, AT(8, 9), AT(8, 12), "Cancelled"),
                    (3, 7, dt.datetime(2026, 8, 3, 9), dt.datetime(2026, 8, 3, 10), "Confirmed"))
    rows = {(r["space_id"], r["month"].month): tuple(map(str, r[2:]))
            for r in space_occupancy_rate(spark, {"bookings": held, "spaces": spaces(spark, monday, None)}).collect()}
    # Mondays of ten hours: five in June, four in July, five in August.
    assert rows == {(1, 6): ("50.00", "2.50", "5.00"), (1, 7): ("40.00", "0.01", "0.01"), (1, 8): ("50.00", "0.00", "0.00"),
                    **{(2, m): ("0.00", "0.00", "None") for m in (6, 7, 8)}}


def test_occupancy_over_a_break_and_midnight(spark, capsys):
    hours = [(2, "08:00:00", "12:00:00"), (2, "13:00:00", "18:00:00"), (1, "20:00:00", "24:00:00")]
    held = bookings(spark, *[(1, 7, AT(7, 21), AT(8, 14), "Completed")] * 2, (1, None, AT(8, 11), AT(8, 13), "Confirmed"),
                    (None, 7, AT(8, 9), AT(8, 18), "Completed"))
    report = space_occupancy_rate(spark, {"bookings": held, "spaces": spaces(spark, hours)})
    report.explain()
    assert f", {HOUR})" not in capsys.readouterr().out  # bookings are shuffled whole, not a row for each hour
    # Five Mondays of nine hours and four Sundays of four; booked from 21 to 24, 8 to 12 and 13 to 14 o'clock.
    assert [tuple(map(str, r[2:])) for r in report.collect()] == [("61.00", "8.00", "13.11")]


@pytest.mark.parametrize("report", [peak_presence, space_attendance, space_occupancy_rate])
def test_without_rows(spark, report):
    assert report(spark, {"bookings": bookings(spark), "access_log": visits(spark), "spaces": spaces(spark)}).count() == 0


def test_any_session_time_zone(spark):
    """A night in which the session's own zone skips an hour is as long as any other."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        log = visits(spark, (1, 7, dt.datetime(2026, 3, 29, 1, 30), dt.datetime(2026, 3, 29, 3, 30), "Allowed"))
        held = bookings(spark, (1, 7, dt.datetime(2026, 3, 29, 1), dt.datetime(2026, 3, 29, 4), "Completed"))
        row = space_attendance(spark, {"bookings": held, "access_log": log, "spaces": spaces(spark, [])}).first()
        assert (row["booked_hours"], row["attended_hours"]) == (3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
