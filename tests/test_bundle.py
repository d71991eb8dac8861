"""The refreshed report tables equal the reports built one by one."""

import os
import shutil
import tempfile

from chatfunnel.plans import bundle, reports
from chatfunnel.sources.tables import load_tables


def test_bundle_matches_single_reports(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    scratch = tempfile.mkdtemp(prefix="bundle-")
    try:
        summary = {r.report: r for r in bundle.refresh_reports(
            t, os.path.join(scratch, "out"), os.path.join(scratch, "work")).collect()}
        assert sorted(summary) == sorted(bundle.REPORTS)
        for name in bundle.REPORTS:
            want = sorted(tuple(r) for r in getattr(reports, name)(t).collect())
            got = sorted(tuple(r) for r in spark.read.parquet(summary[name].path).collect())
            assert got == want, name
            assert summary[name].rows == len(want)
    finally:
        shutil.rmtree(scratch)
