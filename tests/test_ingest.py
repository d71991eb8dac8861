"""Loading raw files that differ from each other, and reports written as tables; the rows are made up for the test."""

import os
import tempfile
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chatfunnel import jobs
from chatfunnel.config import DEFAULT_CONFIG
from chatfunnel.plans.published import publish
from chatfunnel.sources import ingest
from chatfunnel.sources.schemas import MESSAGES
from chatfunnel.sources.tables import MissingColumnsError

AT = datetime(2026, 5, 1)


def messages(spark, *ids):
    return spark.createDataFrame([(i, 1, 8, f"text {i}", "lead", None, AT, AT) for i in ids], MESSAGES).coalesce(1)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="raw files-")


def test_a_later_file_without_a_column_is_rejected(spark, folder):
    messages(spark, 1, 2).write.parquet(f"{folder}/raw/a")
    messages(spark, 3).drop("sent_at").write.parquet(f"{folder}/raw/b")
    with pytest.raises(MissingColumnsError, match="sent_at"):
        ingest.ingest_messages(spark, [f"{folder}/raw/a", f"{folder}/raw/b"], f"{folder}/out")
    assert not os.path.exists(f"{folder}/out")


def test_files_may_differ_in_order_types_and_further_columns(spark, folder):
    messages(spark, 1, 2).write.parquet(f"{folder}/raw/day=1")
    other = messages(spark, 2, 3).withColumn("lead_id", F.col("lead_id").cast("int")).withColumn("extra", F.lit("x"))
    other.select(*reversed(other.columns)).write.parquet(f"{folder}/raw/day=2")
    got = ingest.ingest_messages(spark, f"{folder}/raw", f"{folder}/out")
    assert got.columns == MESSAGES.fieldNames()
    assert sorted((r.message_id, r.lead_id, r.content, r.sent_at) for r in got.collect()) == [(i, 1, f"text {i}", AT) for i in (1, 2, 3)]


def test_columns_in_folder_names_count_as_present(spark, folder):
    messages(spark, 1).drop("tenant_id").write.parquet(f"{folder}/raw/tenant_id=8")
    messages(spark, 2).drop("tenant_id").withColumn("extra", F.lit(1)).write.parquet(f"{folder}/raw/tenant_id=9")
    got = ingest.ingest_messages(spark, f"{folder}/raw", f"{folder}/out")
    assert sorted((r.message_id, r.tenant_id) for r in got.collect()) == [(1, 8), (2, 9)]


def test_published_tables_are_read_back_in_order_and_never_replaced(spark, folder):
    rows = spark.createDataFrame([(2, "b", 1), (1, "b", 2), (1, "a", 3), (3, None, 4)], "tenant_id long, name string, n int")
    got = publish(rows.repartition(4), f"{folder}/report", ["tenant_id", "name"], ["tenant_id"])
    assert [tuple(r) for r in got.collect()] == [(1, "a", 3), (1, "b", 2), (2, "b", 1), (3, None, 4)]
    assert spark.read.parquet(f"{folder}/report").count() == 4
    with pytest.raises(Exception, match="already exists"):
        publish(rows, f"{folder}/report", ["tenant_id"])


@pytest.mark.parametrize("name,order", [
    ("monthly_bot_metrics", ["sort_order"]), ("ad_cohort_funnel", ["sort_order"]), ("ad_observed_period", ["metric"]),
    ("ad_period_funnel", ["sort_order"]), ("all_tenant_monthly_metrics", ["tenant_id", "sort_order"]),
    ("message_quality_report", ["tenant_id"]), ("tenant_month_rates", ["tenant_id", "month"]),
    ("value_presentation_figures", ["account_id", "month", "figure"])])
def test_reports_are_tables_in_order(spark, data_root, name, order):
    report = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    rows = report.collect()
    keys = [tuple(r[c] for c in order) for r in rows]
    assert rows and keys == sorted(keys)
    folder = os.path.dirname(report.inputFiles()[0]).split("/tenant_id=")[0]
    assert f"/{name}/" in folder and spark.read.parquet(folder).count() == len(rows)


def test_jobs_take_another_tenant(spark, data_root):
    base, other = os.path.join(data_root, "sf0.001"), replace(DEFAULT_CONFIG, tenant_id=100)
    assert {r.tenant_id for r in jobs.tenant_messages(spark, base, other).select("tenant_id").distinct().collect()} <= {100}
    assert abs((DEFAULT_CONFIG.at_present().as_of - datetime.now()).total_seconds()) < 60
