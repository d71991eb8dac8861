"""Chat sessions against a plain pass over each lead's messages; the chats are made up for the test."""

import datetime as dt
import random
import re

import pytest

from chatfunnel.operators.activity import conversation_sessions
from chatfunnel.sources.schemas import MESSAGES

SECOND = dt.timedelta(seconds=1)


def plain_sessions(rows, gap):
    found, last = {}, {}
    for _, lead, tenant, _, sender, origin, sent, _ in sorted((r for r in set(rows) if r[1] and r[6]), key=lambda r: r[6]):
        key = (tenant, lead)
        if key not in last or sent - last[key][1] > gap * SECOND:
            last[key] = found[(*key, sent)] = [sent, sent, 0, 0, False]
        session = last[key]
        session[1:] = [sent, session[2] + 1, session[3] + (sender == " Bot "), session[4] or origin == "x CTWA"]
    return sorted((*key[:2], *value) for key, value in found.items())


@pytest.mark.parametrize("gap", [0, 1800, 7200])
def test_sessions_end_after_silence(spark, gap):
    random.seed(gap)
    steps = [dt.timedelta(0), SECOND, gap * SECOND, gap * SECOND + dt.timedelta(microseconds=1), 3 * gap * SECOND / 4]
    rows, sent = [], dt.datetime(1969, 12, 31, 12)
    for i in range(400):
        sent += random.choice(steps)
        rows.append((i, random.choice([1, 1, 1, 2, None]), i // 200, "hola", random.choice([" Bot ", "lead", None]),
                     random.choice(["x CTWA", None, None]), random.choice([sent] * 9 + [None]), None))
    got = conversation_sessions(spark.createDataFrame(rows + rows[::3], MESSAGES), gap)
    assert sorted(map(tuple, got.collect())) == plain_sessions(rows, gap)


def test_sessions_sort_only_sums(spark, capsys):
    conversation_sessions(spark.createDataFrame([], MESSAGES)).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"\bSort \[", plan)) == 1 and "SortAggregate" not in plan
