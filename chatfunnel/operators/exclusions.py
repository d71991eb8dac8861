"""Lead exclusion: block list, manual review verdicts and blocked phones.

A lead is blacklisted when it is listed, when any review says it is not a real
buyer (a positive review overrides nothing) or when any of its phones matches
a phone rule. The verdict does not depend on time, so it applies to every
month of every report, retroactively.

Everything here is keyed by ``lead_id``. Rule tables are reduced to one row
per lead before they are joined, so repeated rule rows never fan a report out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .messages import lead_messages, tenant_messages


def _rule_table(phone_rules: DataFrame, kind: str) -> DataFrame:
    return (phone_rules.filter(F.col("kind") == F.lit(kind))
            .select(F.col("rule")).filter(F.col("rule").isNotNull()).distinct())


def phone_hits(prospects: DataFrame, phone_rules: DataFrame) -> DataFrame:
    """Distinct leads holding at least one blocked phone, compared as stored.

    Exact rules are an equi-join on the phone. Prefix rules are an equi-join of
    every prefix of the phone with the rule, so no theta join is needed and no
    phone value becomes a shuffle key (a few test numbers recur across many
    leads). The rule table is fixed and tiny, so the joins broadcast it.
    """
    pairs = (prospects.filter(F.col("lead_id").isNotNull() & F.col("phone").isNotNull())
             .select("lead_id", "phone").distinct())
    exact = pairs.join(F.broadcast(_rule_table(phone_rules, "exact")),
                       pairs["phone"] == F.col("rule"), "left_semi").select("lead_id")
    prefixes = pairs.select(
        "lead_id",
        F.explode(F.transform(F.sequence(F.lit(1), F.length("phone")),
                              lambda i: F.substr(F.col("phone"), F.lit(1), i))).alias("prefix"))
    by_prefix = prefixes.join(F.broadcast(_rule_table(phone_rules, "prefix")),
                              F.col("prefix") == F.col("rule"), "left_semi").select("lead_id")
    return exact.unionByName(by_prefix).distinct()


def phone_flags(prospects: DataFrame, phone_rules: DataFrame) -> DataFrame:
    """Per lead of ``prospects``: true if any phone is blocked, false if some phone is
    known and none is blocked, null if every phone is null."""
    leads = (prospects.filter(F.col("lead_id").isNotNull())
             .groupBy("lead_id").agg(F.count("phone").alias("known_phones")))
    hits = phone_hits(prospects, phone_rules).withColumn("hit", F.lit(True))
    return leads.join(hits, "lead_id", "left").select(
        "lead_id",
        F.when(F.col("hit"), F.lit(True))
         .when(F.col("known_phones") > 0, F.lit(False)).alias("phone_blacklisted"))


def lead_rules(blocked_leads: DataFrame, lead_reviews: DataFrame) -> DataFrame:
    """One row per lead of the block list or the reviews: ``listed`` and ``rejected``."""
    listed = blocked_leads.filter(F.col("lead_id").isNotNull()).select(
        "lead_id", F.lit(True).alias("listed"), F.lit(False).alias("rejected"))
    reviewed = lead_reviews.filter(F.col("lead_id").isNotNull()).select(
        "lead_id", F.lit(False).alias("listed"),
        F.coalesce(F.col("is_real_lead") == F.lit(False), F.lit(False)).alias("rejected"))
    return (listed.unionByName(reviewed).groupBy("lead_id")
            .agg(F.bool_or("listed").alias("listed"), F.bool_or("rejected").alias("rejected")))


def blocked_lead_ids(blocked_leads: DataFrame, lead_reviews: DataFrame,
                     prospects: DataFrame, phone_rules: DataFrame) -> DataFrame:
    """Distinct leads that some rule blacklists, wherever they occur."""
    by_rule = (lead_rules(blocked_leads, lead_reviews)
               .filter(F.col("listed") | F.col("rejected")).select("lead_id"))
    return by_rule.unionByName(phone_hits(prospects, phone_rules)).distinct()


def lead_universe(messages: DataFrame, appointments: DataFrame,
                  tenant_id: int | None) -> DataFrame:
    """Leads known to a tenant: those with a message to it plus every booked lead.

    ``tenant_id=None`` takes every tenant's message leads.
    """
    chat = tenant_messages(messages, tenant_id).select("lead_id")
    booked = appointments.filter(F.col("lead_id").isNotNull()).select("lead_id")
    return chat.unionByName(booked).distinct()


def verdicts(universe: DataFrame, blocked: DataFrame) -> DataFrame:
    """``(lead_id, is_blacklisted)`` for every lead of ``universe``; never null."""
    flagged = blocked.withColumn("flag", F.lit(True))
    return universe.join(flagged, "lead_id", "left").select(
        "lead_id", F.coalesce(F.col("flag"), F.lit(False)).alias("is_blacklisted"))


def lead_blacklist(messages: DataFrame, appointments: DataFrame, prospects: DataFrame,
                   blocked_leads: DataFrame, lead_reviews: DataFrame, phone_rules: DataFrame,
                   tenant_id: int | None) -> DataFrame:
    """One verdict per lead known to the tenant (every tenant for ``None``)."""
    return verdicts(lead_universe(messages, appointments, tenant_id),
                    blocked_lead_ids(blocked_leads, lead_reviews, prospects, phone_rules))


def drop_blacklisted(rows: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Rows whose lead is not marked blacklisted; leads without a verdict stay."""
    marked = blacklist.filter(F.col("is_blacklisted")).select("lead_id")
    return rows.join(marked, "lead_id", "left_anti")


def blacklist_reasons(messages: DataFrame, appointments: DataFrame, prospects: DataFrame,
                      blocked_leads: DataFrame, lead_reviews: DataFrame,
                      phone_rules: DataFrame, tenant_id: int) -> DataFrame:
    """Counts of the tenant's known leads per exclusion rule; a lead counts under each rule."""
    universe = lead_universe(messages, appointments, tenant_id)
    rules = lead_rules(blocked_leads, lead_reviews)
    phones = phone_hits(prospects, phone_rules).withColumn("phone", F.lit(True))
    flags = (universe.join(rules, "lead_id", "left").join(phones, "lead_id", "left")
             .select(F.coalesce("listed", F.lit(False)).alias("listed"),
                     F.coalesce("rejected", F.lit(False)).alias("rejected"),
                     F.coalesce("phone", F.lit(False)).alias("phone")))
    counts = flags.agg(
        F.count_if("listed").alias("listed"), F.count_if("phone").alias("phone"),
        F.count_if("rejected").alias("rejected"),
        F.count_if(F.col("listed") | F.col("phone") | F.col("rejected")).alias("any"))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("reason"), F.col(name).cast("bigint").alias("leads"))
        for name in ("listed", "phone", "rejected", "any")])))


def lead_blacklist_all(messages: DataFrame, appointments: DataFrame, prospects: DataFrame,
                       blocked_leads: DataFrame, lead_reviews: DataFrame,
                       phone_rules: DataFrame) -> DataFrame:
    """The verdict for every lead of every tenant (message or booking leads)."""
    universe = (lead_messages(messages).select("lead_id")
                .unionByName(appointments.filter(F.col("lead_id").isNotNull())
                             .select("lead_id")).distinct())
    return verdicts(universe, blocked_lead_ids(blocked_leads, lead_reviews, prospects,
                                               phone_rules))
