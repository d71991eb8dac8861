"""Exact trigram word similarity of a name within a text.

The score of name ``n`` within text ``c`` is the largest Jaccard similarity
between the set ``A`` of the name's trigrams and the set of trigrams of any
contiguous run of the text's trigram sequence ``B``; 0 when either is empty.

Only runs that start and end on a member of ``A`` can be best: trimming a
non-member from either end never lowers the score. The search goes through the
text from its end and keeps the distinct trigrams ahead, nearest first. From each
member it follows them until even a perfect finish could not beat the best score
found. Repeated trigrams cost nothing, so the time grows with the length of the
text. It runs in Arrow batches, and only on text and name pairs that the index of
rare trigrams and the native set filter kept.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN_OVERLAP = T.StructType([T.StructField("shared", T.IntegerType()),
                            T.StructField("total", T.IntegerType())])


def best_run_overlap(name_grams: Sequence[str], text_grams: Sequence[str]) -> tuple[int, int]:
    """``(intersection, union)`` of the best run; ``(0, 1)`` when nothing overlaps."""
    wanted = set(name_grams)
    a = len(wanted)
    if a == 0 or len(text_grams) == 0:
        return 0, 1
    best_i, best_u = 0, 1
    ahead: dict[str, bool] = {}  # distinct trigrams from here on, the nearest last
    for gram in reversed(text_grams):
        ahead.pop(gram, None)
        ahead[gram] = gram in wanted
        if not ahead[gram]:
            continue
        inter = extra = 0
        for member in reversed(ahead.values()):
            if member:
                inter += 1
                if inter * best_u > best_i * (a + extra):
                    best_i, best_u = inter, a + extra
                if inter == a:
                    break
            else:
                extra += 1
                # Even every remaining name trigram could not beat the best run now.
                if a * best_u <= best_i * (a + extra):
                    break
        if best_i == best_u:
            break
    return best_i, best_u


@F.pandas_udf(RUN_OVERLAP)
def _best_run(name_grams: pd.Series, text_grams: pd.Series) -> pd.DataFrame:
    """Arrow-batched wrapper of :func:`best_run_overlap`."""
    shared, total = [], []
    for a, b in zip(name_grams, text_grams):
        i, u = best_run_overlap(list(a) if a is not None else [],
                                list(b) if b is not None else [])
        shared.append(i)
        total.append(u)
    return pd.DataFrame({"shared": shared, "total": total})


# Declared non-deterministic only to pin its place in the plan: the optimizer
# would otherwise merge the filters around it and run Python on every
# text-name pair instead of the few that pass the native candidate filter.
best_run = _best_run.asNondeterministic()
