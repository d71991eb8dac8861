"""Project mentions: exact (substring) and approximate (trigram similarity) matches.

Plan, designed so that the chat log is read once and never shuffled whole:

1. Reduce real-content messages to distinct ``(tenant_id, content)`` texts,
   keyed by two independent hashes of the content (96 bits). Chat logs repeat
   the same short texts endlessly, so this removes most of the work.
2. Look every trigram of a text up in an inverted index of its tenant's names.
   A name is listed under its rarest trigrams only: so many that a text without
   any of them can neither contain the name nor score ``threshold``. A text thus
   meets the few names it may mention, not the whole catalogue. The index is
   broadcast after its size is checked; beyond the bound it is joined by shuffle,
   with the keys of the texts alone.
3. Keep a pair when the name matches as a substring or when the text holds at
   least ``threshold x |A|`` of the name's trigrams. No similarity match is
   lost by this filter: a run shares at most that many trigrams and its union
   with ``A`` has at least ``|A|`` members.
4. Score the kept pairs exactly (see :mod:`.similarity`) and compare in
   integers against the threshold.
5. Map the matched texts back to messages with an equi-join on the hash keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.text import WORD_PATTERN, contains_pattern, has_content, word_trigrams
from ..functions.timecols import month_of
from ..session import is_small
from .catalogue import active_projects
from .messages import MESSAGE_COLUMNS, bot_events, conversation_events, distinct_messages
from .similarity import best_run

TEXT_KEYS = ["tenant_id", "tkey", "tchk"]
# Index rows that a name takes at most, but for a few names of over a hundred letters.
ROWS_PER_NAME = 50


def with_text_keys(df: DataFrame) -> DataFrame:
    """Add the two content hashes that identify a text within a tenant."""
    return (df.withColumn("tkey", F.xxhash64("content"))
            .withColumn("tchk", F.hash("content")))


def catalogue_names(active: DataFrame) -> DataFrame:
    """Active names with what matching needs: lower-cased name, LIKE pattern, trigram set."""
    name = F.col("name")
    return (active.select(
        "tenant_id", "project_id", "name",
        F.lower(name).alias("lname"),
        (name.contains("%") | name.contains("_") | name.contains("\\")).alias("wild"),
        contains_pattern(name).alias("pattern"),
        F.array_distinct(word_trigrams(name)).alias("name_grams"))
        .withColumn("n_grams", F.size("name_grams")))


def name_index(names: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG, fuzzy: bool = True) -> DataFrame:
    """Names listed under the trigrams of which a text that mentions them holds at least one.

    Adds ``keys``, the name's trigrams to look for, and ``gram`` and ``place``, one
    row for each of them. A text that scores the threshold lacks at most
    ``|A| - threshold x |A|`` trigrams, so one more than that are enough, and the
    rarest of the catalogue are taken. A text that contains the name holds every
    trigram inside the name's words; the rarest is added. A name without any,
    such as ``Q1`` or ``%``, has the key ``""``, which every text holds.
    """
    frac = cfg.threshold_fraction
    num, den = frac.numerator, frac.denominator
    grams = names.select("project_id", F.explode("name_grams").alias("gram"))
    rarest = (grams.join(grams.groupBy("gram").agg(F.count("*").alias("n")), "gram").groupBy("project_id")
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("n", "gram"))), lambda x: x["gram"]).alias("rarest")))
    rare = F.coalesce("rarest", F.array().cast("array<string>"))
    inside = F.slice(F.filter(rare, lambda g: g.rlike(f"^{WORD_PATTERN}$")), 1, 1)
    lacking = F.col("n_grams") - F.expr(f"(n_grams * {num} + {den - 1}) div {den}") + 1
    keys = F.when(F.size(inside) == 0, F.array(F.lit("")))
    keys = keys.otherwise(F.array_union(F.slice(rare, 1, lacking.cast("int")), inside) if fuzzy else inside)
    return (names.join(rarest, "project_id", "left").withColumn("keys", keys).drop("rarest")
            .select("*", F.posexplode("keys").alias("place", "gram")))


def distinct_texts(conversations: DataFrame) -> DataFrame:
    """Distinct real-content texts per tenant, with keys and trigram arrays."""
    return with_text_keys(conversations.select("tenant_id", "content").distinct()).select(
        *TEXT_KEYS, "content", F.lower("content").alias("lcontent"),
        word_trigrams(F.col("content")).alias("grams")).withColumn(
            "gram_set", F.array_distinct("grams"))


def _pair_with_names(texts: DataFrame, index: DataFrame, small: bool) -> DataFrame:
    """Each text with the names of which it holds a key, once each. A small index is broadcast."""
    held = F.explode(F.concat("gram_set", F.array(F.lit("")))).alias("gram")
    if small:
        pairs = texts.select("*", held).join(F.broadcast(index), ["tenant_id", "gram"])
        # A pair shows up for every key the text holds; the one of the first key stays.
        earlier = F.arrays_overlap(F.slice("keys", 1, F.col("place")), F.concat("gram_set", F.array(F.lit(""))))
        return pairs.filter(~earlier).drop("gram", "place", "keys")
    found = (texts.select(*TEXT_KEYS, held).join(index.select("tenant_id", "gram", "project_id"), ["tenant_id", "gram"])
             .select(*TEXT_KEYS, "project_id").distinct())
    names = index.filter("place = 0").drop("gram", "place", "keys", "tenant_id")
    return found.join(names, "project_id").join(texts, TEXT_KEYS)


def text_matches(conversations: DataFrame, active: DataFrame,
                 cfg: FunnelConfig = DEFAULT_CONFIG, score: bool = True) -> DataFrame:
    """Matched ``(text, project)`` pairs of the same tenant.

    Columns: ``tenant_id, tkey, tchk, project_id, substring, fuzzy, score``.
    ``score`` is the exact similarity (also recorded for substring-only pairs);
    with ``score=False`` only substring matches are produced and nothing runs in
    Python.
    """
    frac = cfg.threshold_fraction
    num, den = frac.numerator, frac.denominator
    index = name_index(catalogue_names(active), cfg, fuzzy=score)
    pairs = _pair_with_names(distinct_texts(conversations), index, is_small(active, cfg.broadcast_row_limit // ROWS_PER_NAME))
    substring = F.coalesce(
        F.when(F.col("wild"), F.ilike(F.col("content"), F.col("pattern")))
         .otherwise(F.col("lcontent").contains(F.col("lname"))), F.lit(False))
    pairs = pairs.withColumn("substring", substring)
    if not score:
        return (pairs.filter("substring")
                .select(*TEXT_KEYS, "project_id", "substring",
                        F.lit(False).alias("fuzzy"), F.lit(None).cast("double").alias("score")))
    shared = F.size(F.array_intersect(F.col("gram_set"), F.col("name_grams")))
    candidate = (F.col("n_grams") > 0) & (shared * F.lit(den) >= F.col("n_grams") * F.lit(num))
    kept = pairs.filter(F.col("substring") | candidate)
    run = best_run(F.col("name_grams"), F.col("grams"))
    scored = kept.withColumn("run", run)
    fuzzy = ((F.col("n_grams") > 0)
             & (F.col("run.shared") * F.lit(den) >= F.col("run.total") * F.lit(num)))
    return (scored.withColumn("fuzzy", fuzzy)
            .filter(F.col("substring") | F.col("fuzzy"))
            .select(*TEXT_KEYS, "project_id", "substring", "fuzzy",
                    (F.col("run.shared").cast("double") / F.col("run.total").cast("double"))
                    .alias("score")))


def matched_texts(conversations: DataFrame, active: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG,
                  kind: str = "either") -> DataFrame:
    """Distinct text keys with a mention of ``kind``: ``substring``, ``fuzzy`` or ``either``."""
    pairs = text_matches(conversations, active, cfg, score=(kind != "substring"))
    if kind == "substring":
        pairs = pairs.filter("substring")
    elif kind == "fuzzy":
        pairs = pairs.filter("fuzzy")
    return pairs.select(*TEXT_KEYS).distinct()


def flag_mentions(rows: DataFrame, matched: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG,
                  flag: str = "is_mention") -> DataFrame:
    """Add a never-null ``flag`` column: the row's real content is a matched text."""
    # The matched set is derived data of unknown size: adaptive execution turns this
    # into a broadcast join at run time when it is small, and splits skewed texts if not.
    marks = matched.withColumn("_hit", F.lit(True))
    keyed = with_text_keys(rows)
    return (keyed.join(marks, TEXT_KEYS, "left")
            .withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))
                        & has_content(F.col("content")))
            .drop("_hit", "tkey", "tchk"))


def _mentions(messages: DataFrame, projects: DataFrame, tenant_id: int,
              cfg: FunnelConfig, kind: str) -> DataFrame:
    conv = conversation_events(messages, tenant_id)
    matched = matched_texts(conv, active_projects(projects, tenant_id), cfg, kind)
    return flag_mentions(conv, matched, cfg).filter("is_mention").select(MESSAGE_COLUMNS)


def substring_mentions(messages: DataFrame, projects: DataFrame, tenant_id: int,
                       cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """A tenant's real-content messages containing one of its active names (LIKE, any case)."""
    return _mentions(messages, projects, tenant_id, cfg, "substring")


def fuzzy_mentions(messages: DataFrame, projects: DataFrame, tenant_id: int,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """A tenant's real-content messages where an active name scores at least the threshold."""
    return _mentions(messages, projects, tenant_id, cfg, "fuzzy")


def project_mentions(messages: DataFrame, projects: DataFrame, tenant_id: int,
                     cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """A tenant's real-content messages mentioning an active project either way, once each."""
    return _mentions(messages, projects, tenant_id, cfg, "either")


def same_month_mentions(messages: DataFrame, projects: DataFrame, tenant_id: int,
                        cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mentions whose lead got a bot message in the same calendar month of ``sent_at``."""
    mentions = project_mentions(messages, projects, tenant_id, cfg)
    bot_months = (bot_events(messages, tenant_id, cfg)
                  .select("lead_id", month_of(F.col("sent_at")).alias("_month"))
                  .filter(F.col("_month").isNotNull()).distinct())
    return (mentions.withColumn("_month", month_of(F.col("sent_at")))
            .join(bot_months, ["lead_id", "_month"], "left_semi").select(MESSAGE_COLUMNS))


def mention_pair_rows(messages: DataFrame, projects: DataFrame,
                      cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """:func:`mention_pairs` with the message's ``sent_at`` and the ``fuzzy`` flag."""
    conv = distinct_messages(conversation_events(messages, None))
    pairs = text_matches(conv, active_projects(projects, None), cfg)
    return (with_text_keys(conv).join(pairs, TEXT_KEYS)
            .select("message_id", "project_id", "tenant_id", "lead_id", "substring", "fuzzy",
                    "score", "sent_at"))


def mention_pairs(messages: DataFrame, projects: DataFrame,
                  cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every tenant's ``(message_id, project_id)`` mentions with match kind and score."""
    return mention_pair_rows(messages, projects, cfg).select(
        "message_id", "project_id", "tenant_id", "lead_id", "substring", "score")


def project_demand_monthly(messages: DataFrame, projects: DataFrame, verdicts: DataFrame,
                           cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per tenant, project and month of ``sent_at``: distinct clean leads that mentioned the
    project and their distinct mentioning messages.

    A month appears when it has any mention, so it may count 0 clean leads.
    """
    marked = verdicts.filter("is_blacklisted").select("lead_id").withColumn("_bl", F.lit(True))
    pairs = (mention_pair_rows(messages, projects, cfg)
             .filter(F.col("sent_at").isNotNull())
             .select("tenant_id", "project_id", "lead_id", "message_id",
                     month_of(F.col("sent_at")).alias("month"))
             .join(marked, "lead_id", "left"))
    clean = F.col("_bl").isNull()
    return (pairs.groupBy("tenant_id", "project_id", "month")
            .agg(F.count_distinct(F.when(clean, F.col("lead_id"))).alias("leads"),
                 F.count_distinct(F.when(clean, F.col("message_id"))).alias("mentions"))
            .select("tenant_id", "project_id", "month", F.col("leads").cast("bigint"),
                    F.col("mentions").cast("bigint")))


def top_projects(messages: DataFrame, projects: DataFrame, verdicts: DataFrame, k: int = 5,
                 cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each tenant's ``k`` projects mentioned by the most distinct clean leads.

    Ties go to the smaller project id. Ranking runs per tenant over one row per
    mentioned project, so the window sorts catalogue-sized groups only.
    """
    from pyspark.sql import Window

    marked = verdicts.filter("is_blacklisted").select("lead_id")
    leads = (mention_pair_rows(messages, projects, cfg).select("tenant_id", "project_id",
                                                               "lead_id")
             .join(marked, "lead_id", "left_anti").distinct()
             .groupBy("tenant_id", "project_id").agg(F.count("*").alias("leads")))
    order = Window.partitionBy("tenant_id").orderBy(F.col("leads").desc(), "project_id")
    ranked = leads.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = active_projects(projects, None).select("project_id", "name")
    return ranked.join(names, "project_id").select(
        "tenant_id", F.col("rank").cast("int"), "project_id", "name",
        F.col("leads").cast("bigint"))


def approx_fuzzy_mentions(messages: DataFrame, projects: DataFrame,
                          cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Messages of every tenant with a similarity match, without their projects and scores.

    The result may lose a few matches by contract. It loses none: with the index
    of rare trigrams the exact search is as fast as an approximate one.
    """
    conv = distinct_messages(conversation_events(messages, None))
    matched = matched_texts(conv, active_projects(projects, None), cfg, "fuzzy")
    return (with_text_keys(conv).join(matched, TEXT_KEYS, "left_semi")
            .select("message_id", "tenant_id"))


def unmentioned_projects(messages: DataFrame, projects: DataFrame,
                         cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active catalogue entries that no message of their tenant ever mentioned."""
    conv = conversation_events(messages, None)
    active = active_projects(projects, None)
    mentioned = text_matches(conv, active, cfg).select("project_id").distinct()
    return active.join(mentioned, "project_id", "left_anti").select("project_id", "tenant_id",
                                                                    "name")
