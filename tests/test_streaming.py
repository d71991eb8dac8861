"""Streamed counts from a log of several files, with messages made up for the test."""

import datetime as dt
import os

import pytest

from chatfunnel.sources.schemas import MESSAGES
from chatfunnel.streaming import activity

DAY = dt.datetime(2026, 1, 10, 12)


@pytest.fixture
def log(spark, tmp_path):
    """Three files; the last one has a late row and a copy."""
    def row(key, lead, days):
        return (key, lead, 1, "hola", "Bot" if key == 1 else "lead", "ctwa_ad", DAY + dt.timedelta(days=days), DAY)
    names = ["message_id", "lead_id", "tenant_id", "content", "sender_type", "origin", "sent_at", "created_at"]
    for rows in ([row(1, 7, 1)], [row(2, 8, 1)], [row(3, 7, 0), row(1, 7, 1)]):
        spark.createDataFrame([tuple(dict(zip(names, r))[f.name] for f in MESSAGES) for r in rows], MESSAGES).coalesce(1).write.mode("append").parquet(str(tmp_path / "messages.parquet"))
    return str(tmp_path)


def batches(stream, folder, name):
    activity.run_to_end(stream, str(folder / "out"), name, str(folder / "progress"))
    return len([x for x in os.listdir(folder / "out" / name) if x.startswith("batch=")])


def test_small_files_share_a_batch_of_daily_activity(spark, log, tmp_path):
    counts, _ = activity.daily_activity_streams(activity.message_stream(spark, log))
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert batches(counts, tmp_path, "counts") == 1
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
    found = activity.stream_tenant_daily_activity(spark, log).orderBy("day").collect()
    assert [tuple(r) for r in found] == [(1, DAY.date(), 1, 1, 0), (1, DAY.date() + dt.timedelta(days=1), 2, 2, 1)]


def test_small_files_share_a_batch_of_first_ads(spark, log, tmp_path):
    assert batches(activity.first_ad_stream(activity.message_stream(spark, log)), tmp_path, "one") == 1
    assert batches(activity.first_ad_stream(activity.message_stream(spark, log, 1)), tmp_path, "each") == 3
    for name in ("one", "each"):
        firsts = activity.latest_rows(spark, str(tmp_path / "out"), name, ["tenant_id", "lead_id"])
        assert sorted(map(tuple, firsts.collect())) == [(1, 7, DAY), (1, 8, DAY + dt.timedelta(days=1))]
