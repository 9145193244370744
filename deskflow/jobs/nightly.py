"""The nightly chain of state jobs, restartable after a stop.

Steps run in a fixed order.  Step k reads the tables written by steps
k-1 .. 1 before the original tables (a layered source) and writes only the
tables it changes into its own folder ``<run>/<kk>_<name>``.  A step that
finished leaves a marker table; a rerun of the same run folder skips marked
steps and continues with the first unfinished one.  A step killed half-way
has no marker and simply runs again: it overwrites its own folder only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.jobs.access_jobs import purge_old_access_log, sync_last_access
from deskflow.jobs.billing_jobs import apply_late_fees, block_delinquent_services, invoice_balances
from deskflow.jobs.booking_jobs import mark_no_shows_with_penalty, purge_old_no_shows, release_unconfirmed_bookings
from deskflow.jobs.changes import invoice_reactions, write_state_changes
from deskflow.jobs.membership_jobs import expire_memberships, renewal_reminders, suspend_delinquent_memberships
from deskflow.session import fresh_folder
from deskflow.sinks import write_table
from deskflow.sources.tables import AS_OF, Tables, path_exists

def react_to_invoices(spark: SparkSession, source: list[str], start: list[str], out: str) -> DataFrame:
    """Apply to memberships and bookings what changed in the invoices since the night began."""
    t = Tables(spark, source)
    rows = invoice_reactions(Tables(spark, start).invoices, t.invoices, t)
    write_state_changes(t, rows, out)
    return spark.read.parquet(f"{out}/state_changes.parquet")


STEPS: list[tuple[str, Callable]] = [
    ("invoice_balances", lambda spark, src, as_of, out, start: invoice_balances(spark, src, out=out)),
    ("apply_late_fees", lambda spark, src, as_of, out, start: apply_late_fees(spark, src, as_of, out=out)),
    # Invoices have their new status now; memberships and bookings follow before their own rules run.
    ("react_to_invoices", lambda spark, src, as_of, out, start: react_to_invoices(spark, src, start, out)),
    ("expire_memberships", lambda spark, src, as_of, out, start: expire_memberships(spark, src, as_of, out=out)),
    ("suspend_delinquent_memberships",
     lambda spark, src, as_of, out, start: suspend_delinquent_memberships(spark, src, as_of, out=out)),
    ("block_delinquent_services", lambda spark, src, as_of, out, start: block_delinquent_services(spark, src, as_of, out=out)),
    ("release_unconfirmed_bookings",
     lambda spark, src, as_of, out, start: release_unconfirmed_bookings(spark, src, as_of, out=out)),
    # Before new no-shows are marked, so that none is purged in the night it is charged.
    ("purge_old_no_shows", lambda spark, src, as_of, out, start: purge_old_no_shows(spark, src, as_of, out=out)),
    ("mark_no_shows_with_penalty", lambda spark, src, as_of, out, start: mark_no_shows_with_penalty(spark, src, as_of, out=out)),
    ("purge_old_access_log", lambda spark, src, as_of, out, start: purge_old_access_log(spark, src, as_of, out=out)),
    ("sync_last_access", lambda spark, src, as_of, out, start: sync_last_access(spark, src, out=out)),
    ("renewal_reminders", lambda spark, src, as_of, out, start: renewal_reminders(spark, src, as_of, out=out)),
]


# Steps that add rows to a table which earlier nights have written as well.
APPENDS = {"mark_no_shows_with_penalty": "penalties", "renewal_reminders": "notifications"}


def _carry_over(spark: SparkSession, source: list[str], folder: str, table: str) -> None:
    """Start a step's copy of a table with the rows written so far, so that none is written twice or lost."""
    earlier = next((f"{f}/{table}.parquet" for f in source if path_exists(spark, f"{f}/{table}.parquet")), None)
    if earlier:  # also after a stop: the step then adds its rows anew
        write_table(spark.read.parquet(earlier), folder, table)


def step_folders(run: str) -> list[str]:
    return [f"{run.rstrip('/')}/{k:02d}_{name}" for k, (name, _) in enumerate(STEPS, start=1)]


def layered_source(run: str, source: str | list[str], upto: int | None = None) -> list[str]:
    """Folders to read for step ``upto`` (default: after the last step): newest first, original ones last.

    After the last step this is the source of the next night.
    """
    folders = step_folders(run)[: (len(STEPS) if upto is None else upto)]
    return list(reversed(folders)) + ([source] if isinstance(source, str) else list(source))


def nightly_batch_run(spark: SparkSession, source: str | list[str], as_of=AS_OF, run: str | None = None) -> DataFrame:
    """Run the daily state jobs in order into ``run`` (a new folder by default); returns one row per step."""
    run = run or fresh_folder(spark, "nightly")
    report = []
    for k, ((name, job), folder) in enumerate(zip(STEPS, step_folders(run)), start=1):
        marker = f"{folder}/_step_done.parquet"
        if path_exists(spark, marker):
            done = spark.read.parquet(marker).first()
            report.append((k, name, "skipped", done["changed"]))
            continue
        src = layered_source(run, source, upto=k - 1)
        if name in APPENDS:
            _carry_over(spark, src, folder, APPENDS[name])
        rows = job(spark, src, as_of, folder, layered_source(run, source, upto=0))
        changed = (rows.where("changed") if "changed" in rows.columns else rows).count()
        spark.createDataFrame([(name, changed)], "step string, changed bigint").write.mode("overwrite").parquet(marker)
        report.append((k, name, "ran", changed))
    return spark.createDataFrame(report, "step int, name string, status string, changed bigint").withColumn(
        "run", F.lit(run))


EXTRA_QUERIES = ("nightly_batch_run",)
