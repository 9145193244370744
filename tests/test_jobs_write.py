"""Jobs that change tables: written output is complete, and a second run on it changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from deskflow.jobs import access_jobs, billing_jobs, nightly
from tests.conftest import data_dir

SRC = None


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.01")


@pytest.mark.parametrize("job", [
    billing_jobs.apply_late_fees,
    billing_jobs.block_delinquent_services,
    access_jobs.purge_old_access_log,
])
def test_second_run_changes_nothing(spark, scratch, src, job):
    first = job(spark, src, out=scratch)
    assert first.count() > 0
    assert job(spark, [scratch, src]).count() == 0


def test_late_fee_written_invoice(spark, scratch, src):
    report = billing_jobs.apply_late_fees(spark, src, out=scratch)
    one = report.orderBy("invoice_id").first()
    inv = spark.read.parquet(f"{scratch}/invoices.parquet").where(F.col("invoice_id") == one["invoice_id"]).first()
    assert inv["surcharge"] == one["fee"] and inv["total"] == one["new_total"] and inv["status"] == "Overdue"
    assert inv["lines"][-1]["concept_type"] == "Surcharge" and inv["lines"][-1]["amount"] == one["fee"]
    assert spark.read.parquet(f"{scratch}/invoices.parquet").count() == spark.read.parquet(
        f"{src}/invoices.parquet").count()


def test_purged_access_log_keeps_each_id_once(spark, scratch, src):
    purged = access_jobs.purge_old_access_log(spark, src, out=scratch).count()
    kept = spark.read.parquet(f"{scratch}/access_log.parquet")
    assert kept.count() == kept.select("access_id").distinct().count()
    total = spark.read.parquet(f"{src}/access_log.parquet").select("access_id").distinct().count()
    assert purged + kept.count() == total


def test_invoice_balances_second_run_reports_no_change(spark, scratch, src):
    assert billing_jobs.invoice_balances(spark, src, out=scratch).where("changed").count() > 0
    assert billing_jobs.invoice_balances(spark, [scratch, src]).where("changed").count() == 0


def test_nightly_run_restarts_where_it_stopped(spark, scratch, src):
    run = os.path.join(scratch, "run")
    first = nightly.nightly_batch_run(spark, src, run=run)
    assert [r.status for r in first.collect()] == ["ran"] * len(nightly.STEPS)
    again = nightly.nightly_batch_run(spark, src, run=run).collect()
    assert [r.status for r in again] == ["skipped"] * len(nightly.STEPS)
    assert [r.changed for r in again] == [r.changed for r in first.collect()]
