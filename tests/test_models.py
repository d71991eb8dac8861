"""Lead models against held-out labels, and the forecast against a brute-force fit."""

import os
from datetime import datetime

import numpy as np

from chatfunnel.config import DEFAULT_CONFIG
from chatfunnel.operators import forecast
from chatfunnel.operators.bookings import booked_leads
from chatfunnel.plans import models
from chatfunnel.sources.schemas import MESSAGES
from chatfunnel.sources.tables import load_tables


def _auc(scores, labels):
    """Share of (booked, unbooked) pairs ordered correctly, ties counting half."""
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    pos_arr, neg_arr = np.array(pos)[:, None], np.array(neg)[None, :]
    wins = (pos_arr > neg_arr).sum() + 0.5 * (pos_arr == neg_arr).sum()
    return wins / (len(pos) * len(neg))


def test_booking_propensity_held_out(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    scored = models.booking_propensity(t.messages, t.projects, t.prospects, t.appointments)
    rows = scored.collect()
    booked = {r.lead_id for r in booked_leads(t.appointments).collect()}
    odd_leads = {r.lead_id for r in t.messages.filter("lead_id is not null and lead_id % 2 = 1")
                 .select("lead_id").distinct().collect()}
    assert sorted(r.lead_id for r in rows) == sorted(odd_leads)
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert _auc([r.score for r in rows], [r.lead_id in booked for r in rows]) >= 0.70
    again = models.booking_propensity(t.messages, t.projects, t.prospects, t.appointments)
    assert sorted(rows) == sorted(again.collect())


def test_rejection_scores_keep_verdicts(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    out = models.lead_rejection_scores(t.messages, t.lead_reviews, t.prospects,
                                       t.projects).collect()
    verdicts = {r.lead_id: r.label == 1.0 for r in models.review_labels(t.lead_reviews).collect()}
    leads = {r.lead_id for r in t.messages.filter("lead_id is not null").select("lead_id")
             .distinct().collect()}
    assert len(out) == len(leads) == len({r.lead_id for r in out})
    for r in out:
        assert 0.0 <= r.score <= 1.0
        if r.lead_id in verdicts:
            assert r.reviewed and r.rejected == verdicts[r.lead_id] and not r.flagged
        else:
            assert not r.reviewed and r.rejected is None
            assert r.flagged == (r.score >= 0.5)


def _chat(spark):
    # Made-up chat rows: tenant 1 grows by two leads a month, tenant 2 skips April,
    # tenant 3 has one month; blank texts, copies and July rows do not count.
    rows, mid = [], 0
    per_month = {1: {1: 2, 2: 4, 3: 6, 4: 8, 5: 10, 6: 12}, 2: {3: 5, 5: 1, 6: 3}, 3: {6: 7}}
    for tenant, months in per_month.items():
        for month, leads in months.items():
            for lead in range(leads):
                mid += 1
                ts = datetime(2026, month, 3, 9, 0)
                rows.append((mid, tenant * 1000 + lead, tenant, "hola", "lead", None, ts, ts))
                rows.append((mid, tenant * 1000 + lead, tenant, "hola", "lead", None, ts, ts))
                mid += 1
                rows.append((mid, tenant * 1000 + 500 + lead, tenant, "  ", "lead", None, ts, ts))
    late = datetime(2026, 7, 2, 9, 0)
    rows += [(mid + i + 1, 1900 + i, 1, "hola", "lead", None, late, late) for i in range(40)]
    return spark.createDataFrame(rows, MESSAGES), per_month


def test_forecast_matches_least_squares(spark):
    messages, per_month = _chat(spark)
    got = {(r.tenant_id, r.month.month): r for r in
           forecast.lead_volume_forecast(messages, DEFAULT_CONFIG, horizon=3).collect()}
    assert len(got) == 9
    for tenant, months in per_month.items():
        first = min(months)
        xs = np.arange(first, 7, dtype=float)
        ys = np.array([months.get(int(m), 0) for m in xs], dtype=float)
        for h, month in enumerate((7, 8, 9)):
            if len(xs) == 1:
                want = ys[0]
            else:
                slope, intercept = np.polyfit(xs, ys, 1)
                want = max(0.0, intercept + slope * month)
            row = got[(tenant, month)]
            assert abs(row.forecast_leads - want) < 1e-9, (tenant, month, row, want)
            assert row.history_months == len(xs)
    assert abs(got[(1, 7)].forecast_leads - 14.0) < 1e-9
