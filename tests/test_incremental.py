"""The batch-by-batch calendar equals the whole-table calendar, across stops and restarts."""

import os
import shutil
import tempfile
from datetime import datetime

import pytest

from chatfunnel.plans import incremental, reports
from chatfunnel.sources import schemas
from chatfunnel.sources.tables import load_tables


def _d(day, hour=10):
    return datetime(2026, 6, day, hour, 0)


# Made-up chat log for the test: four created days, an undated row, a copy, a
# message without sent time, mentions, bot replies and a blacklisted lead.
MESSAGES = [
    (1, 100, 8, "hola, info de Torre Azul", "lead", "ctwa_ad", _d(1), _d(1)),
    (2, 100, 8, "claro, te ayudo", "bot", None, _d(1, 11), _d(1, 11)),
    (2, 100, 8, "claro, te ayudo", "bot", None, _d(1, 11), _d(1, 11)),
    (3, 101, 8, "   ", "lead", None, _d(2), _d(2)),
    (4, 101, 8, "precio torre azul?", "lead", None, _d(2), _d(3)),
    (5, 102, 8, "hola", "lead", "CTWA", None, _d(3)),
    (6, 102, 8, "buenas", "bot", None, datetime(2026, 2, 2, 9, 0), _d(4)),
    (7, 103, 8, "quiero torre azul", "lead", None, _d(4), _d(4)),
    (8, 103, 8, "con gusto", "bot", None, _d(4, 12), None),
    (9, 104, 8, "spam torre azul", "lead", None, _d(4), _d(4)),
    (10, 105, 9, "otro tenant", "lead", None, _d(4), _d(4)),
    (11, None, 8, "sin lead", "lead", None, _d(4), _d(4)),
]
APPOINTMENTS = [
    (1, 100, "assistant", _d(2)),
    (2, 103, "AI assistant", _d(4)),
    (3, 101, "manual", _d(4)),
    (4, 104, "assistant", _d(3)),
    (5, 999, "assistant", _d(1)),
]
PROJECTS = [(1, 8, "Torre Azul", 1, None, datetime(2025, 1, 1))]


def _write_tables(spark, folder, blocked, messages=MESSAGES, appointments=APPOINTMENTS):
    tables = {
        "messages": (messages, schemas.MESSAGES),
        "appointments": (appointments, schemas.APPOINTMENTS),
        "projects": (PROJECTS, schemas.PROJECTS),
        "prospects": ([(1, 102, "+5215550001"), (2, 100, None)], schemas.PROSPECTS),
        "blocked_leads": ([(b, "spam") for b in blocked], schemas.BLOCKED_LEADS),
        "lead_reviews": ([(101, True, None)], schemas.LEAD_REVIEWS),
        "phone_rules": ([("+52155", "prefix")], schemas.PHONE_RULES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stop_resume_and_late_rule(spark):
    scratch = tempfile.mkdtemp(prefix="incremental-")
    try:
        first, later = os.path.join(scratch, "first"), os.path.join(scratch, "later")
        _write_tables(spark, first, blocked=[])
        _write_tables(spark, later, blocked=[104])
        root = os.path.join(scratch, "state")

        t = load_tables(spark, first)
        assert list(incremental.batch_records(t.messages, t.appointments))[-1] is None
        partial = incremental.run(t, root, max_batches=2)
        assert len(incremental.finished_batches(spark, root)) == 2
        assert _rows(partial) != _rows(reports.monthly_bot_metrics(t))

        # The rule blocking lead 104 arrives after two batches and reaches them too.
        t2 = load_tables(spark, later)
        final = _rows(incremental.run(t2, root, max_batches=1))
        final = _rows(incremental.run(t2, root))
        assert final == _rows(reports.monthly_bot_metrics(t2))
        assert len(incremental.finished_batches(spark, root)) == 5

        # A run after the last batch changes nothing.
        assert _rows(incremental.run(t2, root)) == final
        assert len(incremental.finished_batches(spark, root)) == 5

        # A rule that arrives after the last batch still counts.
        last = os.path.join(scratch, "last")
        _write_tables(spark, last, blocked=[100, 104])
        t3 = load_tables(spark, last)
        assert _rows(incremental.run(t3, root)) == _rows(reports.monthly_bot_metrics(t3)) != final
    finally:
        shutil.rmtree(scratch)


def test_uninterrupted_run_matches(spark):
    scratch = tempfile.mkdtemp(prefix="incremental-")
    try:
        _write_tables(spark, os.path.join(scratch, "t"), blocked=[100])
        t = load_tables(spark, os.path.join(scratch, "t"))
        got = _rows(incremental.run(t, os.path.join(scratch, "state")))
        assert got == _rows(reports.monthly_bot_metrics(t))
    finally:
        shutil.rmtree(scratch)


@pytest.mark.parametrize("all_tenants", [False, True])
def test_late_rows_count_once(spark, tmp_path, all_tenants):
    """Late rows of a finished day, later rows without a date, and a booking whose lead writes to a second tenant later."""
    report = reports.all_tenant_monthly_metrics if all_tenants else reports.monthly_bot_metrics
    late = [(20, 106, 8, "torre azul", "lead", None, _d(1), _d(1)), (21, 107, 8, "hola", "lead", None, _d(2), None),
            (22, 106, 8, "claro", "bot", None, _d(1), _d(4)), (23, 103, 9, "hola", "lead", None, _d(9), _d(9))]
    steps = [MESSAGES, MESSAGES + late + late[:1]]
    for k, messages in enumerate(steps):
        _write_tables(spark, str(tmp_path / str(k)), [104], messages, APPOINTMENTS[:4 + k])
        t = load_tables(spark, str(tmp_path / str(k)))
        for _ in range(1 + k):
            got = incremental.run(t, str(tmp_path / "state"), all_tenants=all_tenants)
            want = report(t)
            assert got.columns == want.columns and _rows(got) == _rows(want), k


def test_no_rows_at_all(spark, tmp_path):
    _write_tables(spark, str(tmp_path / "t"), [], [], [])
    assert incremental.run(load_tables(spark, str(tmp_path / "t")), str(tmp_path / "state")).count() == 0
