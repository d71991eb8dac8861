"""Refresh one tenant's four funnel reports as output tables in one run.

The calendar, the cohort funnel and the period funnel all start from the
tenant's classified messages (content, bot and mention flags; the mention
search is the costly part) and from the tenant's blacklist verdicts. Both are
computed once per run and written as tables to the run's work folder, which
also cuts their lineage; the reports then read them back. The observed period
needs only the ad messages.

Each report is written to ``<out_dir>/<report>`` as Parquet, replacing the
previous refresh.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..sources.tables import Tables
from . import reports

REPORTS = ["monthly_bot_metrics", "ad_cohort_funnel", "ad_observed_period", "ad_period_funnel"]


def refresh_reports(t: Tables, out_dir: str, work_dir: str,
                    cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the four reports below ``out_dir``; return ``(report, path, rows)`` per table.

    ``work_dir`` is a folder on shared storage for the run's intermediate tables.
    """
    spark = t.spark
    classified_dir = os.path.join(work_dir, "classified")
    blacklist_dir = os.path.join(work_dir, "blacklist")
    reports.tenant_classified(t, cfg).write.mode("overwrite").parquet(classified_dir)
    reports.tenant_blacklist(t, cfg.tenant_id).write.mode("overwrite").parquet(blacklist_dir)
    classified = spark.read.parquet(classified_dir)
    blacklist = spark.read.parquet(blacklist_dir)

    built = {
        "monthly_bot_metrics": reports.monthly_bot_metrics(t, cfg, classified, blacklist),
        "ad_cohort_funnel": reports.ad_cohort_funnel(t, cfg, classified, blacklist),
        "ad_observed_period": reports.ad_observed_period(t, cfg),
        "ad_period_funnel": reports.ad_period_funnel(t, cfg, classified, blacklist),
    }
    summary = None
    for name in REPORTS:
        path = os.path.join(out_dir, name)
        # Each report is a handful of rows: one file per table.
        built[name].coalesce(1).write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).agg(F.count("*").cast("bigint").alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows")
        summary = rows if summary is None else summary.unionByName(rows)
    return summary
