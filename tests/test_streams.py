"""Streams that get their feed bit by bit, over several runs and with a batch that runs twice, equal the batch result."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deskflow.streaming import feeds
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

STREAMS = {"last_access_stream": ["access_log"], "invoice_balance_stream": ["payments"], "daily_attendance_stream": ["access_log"],
           "scan_decisions_stream": ["door_scans"], "visit_pairing_stream": ["door_scans"], "no_show_stream": ["bookings", "access_log"]}


def forget_last_commit(root):
    """As if the last batch had failed after its outputs were written: it runs again."""
    commits = f"{root}/_checkpoint/commits"
    last = max((int(n) for n in os.listdir(commits) if n.isdigit()))
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


@pytest.mark.parametrize("name", STREAMS)
def test_feed_in_pieces(spark, scratch, name):
    source, folder, root = data_dir("sf0.001"), f"{scratch}/tables", f"{scratch}/stream"
    shutil.copytree(source, folder, ignore=lambda _, names: [f"{t}.parquet" for t in STREAMS[name]])
    os.chmod(folder, 0o755)  # the copy of a read-only folder is read-only too
    feed = {t: pq.read_table(f"{source}/{t}.parquet") for t in STREAMS[name]}
    for turn in range(3):
        for table, rows in feed.items():
            size = rows.num_rows // 3 + 1
            piece = rows.slice(turn * size, size)
            if table != "bookings":  # some rows come again much later
                piece = pa.concat_tables([piece, rows.slice(0, 40 * turn)])
            os.makedirs(f"{folder}/{table}.parquet", exist_ok=True)
            pq.write_table(piece, f"{folder}/{table}.parquet/{turn}.parquet")
        if turn == 2:
            forget_last_commit(root)
        early = {"as_of": "2025-01-01 00:00:00"} if name == "no_show_stream" and turn < 2 else {}
        result = getattr(feeds, name)(spark, folder, root=root, **early)
    assert_same_rows(result, getattr(feeds, f"{name.upper()}_SQL"), source)


def test_members_show_their_last_entry(spark, scratch):
    last = {r.member_id: r.last_entered_at for r in feeds.last_access_stream(spark, data_dir("sf0.001"), root=scratch).collect()}
    members = feeds.members_with_last_access(spark, data_dir("sf0.001"), scratch).collect()
    assert last and all(m.last_access_at == last.get(m.member_id) for m in members)
