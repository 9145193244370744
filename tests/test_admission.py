"""Batch admission equals a one-request-at-a-time pass in plain Python, and never double-books."""

import datetime as dt
import os
from collections import defaultdict

import pandas as pd
import pytest

from deskflow.jobs.requests import _greedy, admit_booking_requests
from tests.conftest import data_dir

AS_OF = dt.datetime(2026, 6, 15)
LIVE = {"Pending", "Confirmed", "Completed"}


def _read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _sequential(folder):
    req = _read(folder, "app_requests")
    req = req[req.kind == "book"].drop_duplicates("request_id").sort_values(["requested_at", "request_id"])
    members = set(_read(folder, "members").member_id)
    spaces = {r.space_id: r for r in _read(folder, "spaces").itertuples()}
    inv = _read(folder, "invoices")
    debt = set(inv[inv.status.isin(["Pending", "Partial", "Overdue"]) & (inv.due_on < AS_OF.date())].member_id)
    live = defaultdict(list)
    for b in _read(folder, "bookings").itertuples():
        if b.status in LIVE and b.end_at > b.start_at:
            live[b.space_id].append((b.start_at, b.end_at))
    taken = defaultdict(list)

    def is_open(space, ts):
        wd = (ts.weekday() + 1) % 7 + 1
        tod = ts.strftime("%H:%M:%S")
        return any(h["weekday"] == wd and h["opens"] <= tod <= h["closes"] for h in space.opening_hours)

    out = {}
    for r in req.itertuples():
        s, e = r.start_at, r.end_at
        space = spaces.get(r.space_id)
        if pd.isna(r.member_id) or r.member_id not in members:
            why = "unknown member"
        elif space is None:
            why = "unknown space"
        elif pd.isna(s) or pd.isna(e) or e <= s:
            why = "invalid range"
        elif r.member_id in debt:
            why = "debt"
        elif space.status != "Available" or any(s < be and e > bs for bs, be in live[r.space_id] + taken[r.space_id]):
            why = "not available"
        elif not (is_open(space, s) and is_open(space, e)):
            why = "closed"
        elif r.attendees > space.capacity:
            why = "over capacity"
        else:
            why = None
            taken[r.space_id].append((s, e))
        out[r.request_id] = why
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_admission_matches_sequential_pass(spark, folder):
    path = data_dir(folder)
    if not os.path.exists(path):
        pytest.skip(path)
    got = {r.request_id: r.reason for r in admit_booking_requests(spark, path).collect()}
    want = _sequential(path)
    assert got == want
    assert sum(v is None for v in got.values()) > 0


def test_long_chain_of_competing_requests():
    n = 100_000
    start = pd.Timestamp("2026-07-01") + pd.to_timedelta(range(n), unit="min")
    chain = pd.DataFrame({"request_id": range(n), "requested_at": pd.Timestamp("2026-06-01"), "start": start, "end": start + pd.Timedelta(minutes=2)})
    assert _greedy(chain).accepted.tolist() == [i % 2 == 0 for i in range(n)]
