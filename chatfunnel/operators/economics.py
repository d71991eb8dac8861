"""Per-account unit economics of the assisted sales funnel.

The formulas turn commission revenue, fixed costs and funnel rates into money:

* annual margin: ``net_revenue = gross x (1 - office_pct - franchise_pct)``,
  ``fixed = 12 x monthly fixed costs``, ``ebt = net_revenue - fixed``,
  ``tax = ebt x tax_pct`` (negative on a loss), ``profit = ebt - tax``,
  ``margin = profit / gross``;
* per sale: ``commission = avg_sale x commission_pct``,
  ``net_per_sale = commission x margin``, ``sale_coverage = net_per_sale / fee``;
* monthly projection: ``marketing = lead_volume x cost_per_lead``,
  ``appts = lead_volume x appt_rate``, ``sales = appts / appts_per_sale``,
  ``gain = sales x net_per_sale``, ``net_before_fee = gain - marketing``,
  ``net_after_fee = net_before_fee - fee``;
* time value: ``hours_saved x profit / work_hours`` and its fee coverage;
* first-sale progress: ``leads_for_sale = appts_per_sale / appt_rate``.

Every division is null on a zero or null divisor, nulls propagate and nothing
is rounded. Facts are aggregated per account before the (small) account table
is joined, so the joins never fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.numeric import safe_divide
from ..functions.text import has_content
from ..functions.timecols import month_of
from .bookings import bot_appointments

MONEY_COLUMNS = ["marketing", "gain", "net_before_fee", "net_after_fee"]


def annual_margin(revenue: DataFrame, accounts: DataFrame) -> DataFrame:
    """Profit and net margin per account and year with revenue and an accounts row."""
    gross = (revenue.groupBy("account_id", "year")
             .agg(F.sum("amount").cast("decimal(28,2)").alias("gross")))
    c = F.col
    net_revenue = c("gross").cast("double") * (F.lit(1.0) - c("office_pct") - c("franchise_pct"))
    fixed = F.lit(12.0) * (c("assistant_cost") + c("accountant_cost") + c("office_cost"))
    return (gross.join(accounts, "account_id")
            .withColumn("net_revenue", net_revenue)
            .withColumn("fixed", fixed)
            .withColumn("ebt", c("net_revenue") - c("fixed"))
            .withColumn("tax", c("ebt") * c("tax_pct"))
            .withColumn("profit", c("ebt") - c("tax"))
            .withColumn("margin", safe_divide(c("profit"), c("gross").cast("double")))
            .select("account_id", "year", "gross", "net_revenue", "fixed", "ebt", "tax",
                    "profit", "margin"))


def sale_economics(margin: DataFrame, accounts: DataFrame) -> DataFrame:
    """Commission, net per sale and fee coverage per annual margin row."""
    c = F.col
    return (margin.select("account_id", "year", "margin").join(accounts, "account_id")
            .withColumn("commission", c("avg_sale") * c("commission_pct"))
            .withColumn("net_per_sale", c("commission") * c("margin"))
            .withColumn("sale_coverage", safe_divide(c("net_per_sale"), c("service_fee")))
            .select("account_id", "year", "commission", "net_per_sale", "sale_coverage"))


def tenant_month_rates(messages: DataFrame, appointments: DataFrame, blocked: DataFrame,
                       cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per tenant and month: clean conversation lead-months, those booked by the bot that
    month, and the booking rate.

    ``blocked`` is the set of blacklisted lead ids, judged over every lead. A
    month in which only blacklisted leads wrote has 0 leads and a null rate.
    """
    lead_months = (messages.filter(F.col("lead_id").isNotNull() & F.col("sent_at").isNotNull()
                                   & has_content(F.col("content")))
                   .select("tenant_id", "lead_id", month_of(F.col("sent_at")).alias("month"))
                   .distinct()
                   .join(blocked.select("lead_id").distinct().withColumn("_blocked", F.lit(True)), "lead_id", "left"))
    clean = F.col("_blocked").isNull()
    booked = (bot_appointments(appointments, cfg)
              .select("lead_id", month_of(F.col("created_at")).alias("month")).distinct()
              .withColumn("_booked", F.lit(True)))
    return (lead_months.join(booked, ["lead_id", "month"], "left")
            .groupBy("tenant_id", "month")
            .agg(F.count_if(clean).alias("leads"), F.count_if(clean & F.col("_booked")).alias("booked"))
            .select("tenant_id", "month", F.col("leads").cast("bigint"),
                    F.col("booked").cast("bigint"),
                    safe_divide(F.col("booked").cast("double"), F.col("leads").cast("double"))
                    .alias("appt_rate")))


def monthly_projection(rates: DataFrame, sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """Projected sales, gain and net result per account-month with rates and sale economics."""
    c = F.col
    per_month = (rates.select(c("tenant_id").alias("account_id"), "month", "appt_rate")
                 .withColumn("year", F.year("month")))
    return (per_month.join(sales.select("account_id", "year", "net_per_sale"),
                           ["account_id", "year"])
            .join(accounts, "account_id", "left")
            .withColumn("marketing", c("lead_volume") * c("cost_per_lead"))
            .withColumn("appts", c("lead_volume") * c("appt_rate"))
            .withColumn("sales", safe_divide(c("appts"), c("appts_per_sale")))
            .withColumn("gain", c("sales") * c("net_per_sale"))
            .withColumn("net_before_fee", c("gain") - c("marketing"))
            .withColumn("net_after_fee", c("net_before_fee") - c("service_fee"))
            .select("account_id", "month", "marketing", "appts", "sales", "gain",
                    "net_before_fee", "net_after_fee"))


def time_value(activity: DataFrame, margin: DataFrame, accounts: DataFrame) -> DataFrame:
    """Value of the hours the bot saved per account-month, at the hourly profit."""
    c = F.col
    kinds = ["read", "write", "document"]
    hours = (activity.filter(c("kind").isin(kinds))
             .groupBy("account_id", "month")
             .agg(*[F.coalesce(F.sum(F.when(c("kind") == k, c("hours"))), F.lit(0))
                    .alias(k) for k in kinds]))
    return (hours.withColumn("year", F.year("month"))
            .join(margin.select("account_id", "year", "profit"), ["account_id", "year"])
            .join(accounts.select("account_id", "work_hours", "service_fee"), "account_id",
                  "left")
            .withColumn("hours_saved", (c("read") + c("write") + c("document")).cast("double"))
            .withColumn("hourly", safe_divide(c("profit"), c("work_hours")))
            .withColumn("time_value", c("hours_saved") * c("hourly"))
            .withColumn("time_coverage", safe_divide(c("time_value"), c("service_fee")))
            .select("account_id", "month", "hours_saved", "hourly", "time_value",
                    "time_coverage"))


def first_sale_progress(rates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Leads needed for one sale at the observed rate, and progress toward it."""
    c = F.col
    return (rates.select(c("tenant_id").alias("account_id"), "month", "leads", "booked",
                         "appt_rate")
            .join(accounts.select("account_id", "appts_per_sale"), "account_id")
            .withColumn("leads_for_sale", safe_divide(c("appts_per_sale"), c("appt_rate")))
            .withColumn("lead_progress", safe_divide(c("leads").cast("double"),
                                                     c("leads_for_sale")))
            .withColumn("appt_progress", safe_divide(c("booked").cast("double"),
                                                     c("appts_per_sale")))
            .select("account_id", "month", "leads_for_sale", "lead_progress", "appt_progress"))


def convert_currency(rows: DataFrame, fx: DataFrame, money: list[str]) -> DataFrame:
    """One row per input row and display currency; money divided by the rate.

    The rate table is a handful of display currencies, broadcast to every task.
    """
    rates = F.broadcast(fx.select("currency", "rate"))
    others = [c for c in rows.columns if c not in money]
    out = rows.crossJoin(rates)
    return out.select(*others, "currency",
                      *[safe_divide(F.col(m), F.col("rate")).alias(m) for m in money])


def coverage_summary(projection: DataFrame, sales: DataFrame, value: DataFrame) -> DataFrame:
    """Net after fee with the sale and time coverages side by side, never summed."""
    return (projection.select("account_id", "month", "net_after_fee")
            .withColumn("year", F.year("month"))
            .join(sales.select("account_id", "year", "sale_coverage"), ["account_id", "year"],
                  "left")
            .join(value.select("account_id", "month", "time_coverage"), ["account_id", "month"],
                  "left")
            .select("account_id", "month", "net_after_fee", "sale_coverage", "time_coverage"))


def break_even_lead_volume(projection: DataFrame, rates: DataFrame, sales: DataFrame,
                           accounts: DataFrame) -> DataFrame:
    """Monthly lead volume at which projected net after fee is zero."""
    c = F.col
    gain_per_lead = (safe_divide(c("appt_rate"), c("appts_per_sale")) * c("net_per_sale")
                     - c("cost_per_lead"))
    return (projection.select("account_id", "month").withColumn("year", F.year("month"))
            .join(rates.select(c("tenant_id").alias("account_id"), "month", "appt_rate"),
                  ["account_id", "month"], "left")
            .join(sales.select("account_id", "year", "net_per_sale"), ["account_id", "year"],
                  "left")
            .join(accounts.select("account_id", "appts_per_sale", "cost_per_lead",
                                  "service_fee"), "account_id", "left")
            .withColumn("gain_per_lead", gain_per_lead)
            .withColumn("break_even_leads",
                        F.when(c("gain_per_lead") > 0,
                               safe_divide(c("service_fee"), c("gain_per_lead"))))
            .select("account_id", "month", "gain_per_lead", "break_even_leads"))


#: The figures of the value presentation, and whether they rest on the assumed size of a sale or bookings per sale.
FIGURES = {
    "hours_saved": False, "hourly": False, "time_value": False, "time_coverage": False, "margin": False,
    "leads": False, "booked": False, "appt_rate": False, "marketing": False, "appts": False, "service_fee": False,
    "net_per_sale": True, "sale_coverage": True, "leads_for_sale": True, "sales": True, "gain": True,
    "net_before_fee": True, "net_after_fee": True,
}


def value_figures(value: DataFrame, margin: DataFrame, sales: DataFrame, rates: DataFrame, progress: DataFrame,
                  projection: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per account, month and figure, for months with saved time or first-sale progress.

    The arguments are the results of this module's functions; a figure whose
    source has no row for the account and month is null.
    """
    month, year = ["account_id", "month"], ["account_id", "year"]
    wide = (value.join(progress.select(*month, "leads_for_sale"), month, "full")
            .withColumn("year", F.year("month"))
            .join(margin.select(*year, "margin"), year, "left")
            .join(sales.select(*year, "net_per_sale", "sale_coverage"), year, "left")
            .join(rates.withColumnRenamed("tenant_id", "account_id"), month, "left")
            .join(projection, month, "left")
            .join(accounts.select("account_id", "service_fee"), "account_id", "left"))
    return wide.select(*month, F.inline(F.array(*[
        F.struct(F.lit(name).alias("figure"), F.col(name).cast("double").alias("value"), F.lit(assumed).alias("assumed"))
        for name, assumed in FIGURES.items()])))
