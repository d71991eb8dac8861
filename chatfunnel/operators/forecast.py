"""Forecast of each tenant's monthly conversation leads.

History: per tenant and calendar month of ``sent_at``, the distinct leads with
a real-content message (the calendar's first metric, blacklisted leads
included), for the complete months before the month of ``as_of``. Months
inside a tenant's history with no conversation count as zero.

Model: a least-squares line through all complete months of each
tenant's history (``regr_slope`` / ``regr_intercept``, plain aggregates, so
every tenant is fitted in one grouped pass), extended ``horizon`` months past
the last complete month and clipped at zero. A tenant with a single month of
history is forecast flat at that month's count.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.text import has_content
from ..functions.timecols import date_literal, month_of
from .messages import lead_messages


def _month_index(month) -> F.Column:
    return F.year(month) * 12 + F.month(month) - 1


def monthly_conversation_leads(messages: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG
                               ) -> DataFrame:
    """``(tenant_id, month, leads)`` for complete months before ``as_of``, gaps as zero."""
    first_open = date(cfg.as_of.year, cfg.as_of.month, 1)
    convo = (lead_messages(messages).filter(has_content(F.col("content")))
             .select("tenant_id", "lead_id", month_of(F.col("sent_at")).alias("month"))
             .filter(F.col("month") < date_literal(first_open)))
    counts = (convo.distinct().groupBy("tenant_id", "month")
              .agg(F.count("*").alias("leads")))
    spans = counts.groupBy("tenant_id").agg(F.min("month").alias("lo"))
    months = spans.select("tenant_id", F.explode(F.sequence(
        "lo", F.add_months(date_literal(first_open), -1), F.expr("INTERVAL 1 MONTH")))
        .alias("month"))
    return (months.join(counts, ["tenant_id", "month"], "left")
            .select("tenant_id", "month", F.coalesce("leads", F.lit(0)).cast("bigint")
                    .alias("leads")))


def lead_volume_forecast(messages: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG,
                         horizon: int = 3) -> DataFrame:
    """Per tenant and each of the next ``horizon`` months: forecast conversation leads.

    Columns: ``tenant_id``, ``month`` (first day), ``forecast_leads`` (double,
    at least 0), ``history_months`` (months fitted) and ``slope`` (leads per
    month of the fitted line).
    """
    first_open = date(cfg.as_of.year, cfg.as_of.month, 1)
    # Months counted from the first forecast month (history is -1, -2, ...), so the
    # fit stays well conditioned.
    history = monthly_conversation_leads(messages, cfg).withColumn(
        "x", (_month_index(F.col("month")) - _month_index(date_literal(first_open)))
        .cast("double"))
    fitted = (history.groupBy("tenant_id")
              .agg(F.regr_slope(F.col("leads").cast("double"), "x").alias("slope"),
                   F.regr_intercept(F.col("leads").cast("double"), "x").alias("intercept"),
                   F.avg("leads").alias("mean"), F.count("*").alias("history_months")))
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("h"))
    x = F.col("h").cast("double")
    line = F.when(F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * x) \
        .otherwise(F.col("mean"))
    return ahead.select(
        "tenant_id",
        F.add_months(date_literal(first_open), F.col("h").cast("int")).alias("month"),
        F.greatest(line, F.lit(0.0)).cast("double").alias("forecast_leads"),
        F.col("history_months").cast("int"),
        F.coalesce("slope", F.lit(0.0)).cast("double").alias("slope"))
