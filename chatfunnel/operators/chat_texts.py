"""Chats as texts: a training corpus of those whose leads agreed, and what leads ask about."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import has_content, normalized_sender
from ..functions.timecols import event_time, month_of
from ..session import broadcast_if_small, ensure_checkpoint_dir
from .messages import distinct_messages

# A letter with the marks that belong to it, so that accents stored as marks of their own do not split a word.
LETTERS, OTHERS = r"[\p{L}\p{M}]+", r"[^\p{L}\p{M}]+"
EMAIL, NUMBER = r"(?U)\S*@\S*", r"[0-9](?:[ .-]?[0-9]){6,}"
CLAUSE_END = r"[.,;:!?¿¡\n\r]+"
TOPIC_COLUMNS = ("tenant_id long, month date, topic int, words string, example string, messages long, leads long, "
                 "cohesion double")
ROLES = {"lead": "lead", "prospecto": "lead", "bot": "bot", "agent": "agent", "asesor": "agent"}


def _plain(word: Column) -> Column:
    """A word for comparison, without regard to case and accents."""
    return F.collate(word, "UNICODE_CI_AI")


def masked(content: Column, names: Column) -> Column:
    """The text with addresses, long numbers and the words of ``names`` replaced by what they are."""
    text = F.regexp_replace(F.regexp_replace(content, EMAIL, "[email]"), NUMBER, "[number]")
    runs = F.regexp_extract_all(text, F.lit(f"({LETTERS}|{OTHERS})"), 1)
    hidden = F.transform(names, _plain)
    return F.array_join(F.transform(runs, lambda x: F.when(F.array_contains(hidden, _plain(x)), "[name]").otherwise(x)), "")


def consenting_leads(profiles: DataFrame) -> DataFrame:
    """Leads whose chats may be used, with the words of three letters and more of their names.

    One profile must allow the use and none forbid it. Without a name there is
    nothing to mask it by, so the lead's chats are not used.
    """
    words = F.filter(F.regexp_extract_all("full_name", F.lit(f"({LETTERS})"), 1),
                     lambda w: F.length(F.regexp_replace(w, r"\p{M}", "")) >= 3)
    return (profiles.filter("lead_id is not null").groupBy("lead_id")
            .agg(F.bool_or("training_use").alias("one"), F.bool_and("training_use").alias("all"),
                 F.bool_or(F.col("full_name").rlike(r"\p{L}")).alias("named"),
                 F.array_distinct(F.flatten(F.collect_set(words))).alias("names"))
            .filter("one and all and named").select("lead_id", "names"))


def chat_corpus(messages: DataFrame, contact_messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per usable chat of a lead with a tenant: its masked turns in order of time.

    Each row holds a whole chat, which is the unit of training; nothing in it tells whose it is.
    """
    said = distinct_messages(messages.unionByName(contact_messages).filter(F.col("lead_id").isNotNull() & has_content(F.col("content"))))
    sender = normalized_sender(F.col("sender_type"))
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[sender]
    at = event_time(F.col("sent_at"), F.col("created_at"))
    turn = F.struct(at.isNull().alias("untimed"), at.alias("at"), "message_id", role.alias("role"),
                    masked(F.col("content"), F.col("names")).alias("text"))
    return (said.join(consenting_leads(profiles), "lead_id").groupBy("tenant_id", "lead_id")
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select(F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def _clauses(messages: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """What leads wrote, cut at punctuation: one row per clause, with its distinct words of three letters and more.

    With a ``vocabulary``, only its words count. Clauses without words are left out.
    """
    def clause_words(clause: Column) -> Column:
        found = F.regexp_extract_all(F.lower(clause), F.lit(f"({LETTERS})"), 1)
        return F.array_sort(F.array_distinct(F.filter(found, lambda w: F.length(w) >= 3 if vocabulary is None else w.isin(vocabulary))))
    # Words are found inside the explode: a filter on a plain column of them would search each clause once more.
    clauses = F.transform(F.split("content", CLAUSE_END), lambda c: F.struct(c.alias("clause"), clause_words(c).alias("words")))
    return (distinct_messages(messages.filter("lead_id is not null and sent_at is not null")
                              .filter(normalized_sender(F.col("sender_type")).isin("lead", "prospecto")))
            .select("tenant_id", "lead_id", "message_id", month_of(F.col("sent_at")).alias("month"), F.inline(clauses))
            .filter(F.size("words") > 0))


def lead_question_topics(messages: DataFrame, topics: int = 40, common: float = 0.01, seed: int = 7) -> DataFrame:
    """What leads write about, per tenant and month: topics of clauses that share their rarer words.

    Only words in at least the share ``common`` of all clauses shape the topics, so
    that names of single projects do not. Clauses without such a word have no topic
    and are left out, as are messages without a lead or a time. Topics are shared
    by all tenants and months. ``words`` are a topic's three most typical ones and
    ``example`` its most frequent clause; ``messages`` and ``leads`` count those of
    the tenant's month, and a message can have several topics. ``cohesion`` tells
    how well a topic holds together: the share of its clauses that have its most
    typical word. A topic with a low value mixes several questions.
    """
    spark = messages.sparkSession
    ensure_checkpoint_dir(spark)
    # Every clause also counts for the empty word, which gives the number of clauses in the same pass.
    uses = (_clauses(messages).select(F.explode(F.array_append("words", F.lit(""))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).checkpoint())
    # At most (words per clause) / common words can be this frequent, whatever the size of the log.
    vocabulary = [r.word for r in uses.join(F.broadcast(uses.filter("word = ''").select(F.col("n").alias("all"))))
                  .filter((F.col("word") != "") & (F.col("n") >= common * F.col("all"))).select("word").collect()]
    if not vocabulary:
        return spark.createDataFrame([], TOPIC_COLUMNS)
    said = _clauses(messages, sorted(vocabulary))
    # A small constant part keeps vectors of words that every text has from being empty, which have no angle.
    texts = (said.groupBy("words", "clause").agg(F.count("*").alias("n"))
             .groupBy("words").agg(F.sum("n").alias("times"), F.min_by("clause", F.struct(-F.col("n"), "clause")).alias("example"))
             .withColumn("base", F.lit(0.001)).checkpoint())
    model = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="hashed", numFeatures=1 << 14, binary=True), IDF(inputCol="hashed", outputCol="rarity"),
        VectorAssembler(inputCols=["rarity", "base"], outputCol="features"),
        BisectingKMeans(k=topics, distanceMeasure="cosine", weightCol="times", seed=seed, predictionCol="topic")]).fit(texts)
    learnt = model.transform(texts).select("topic", "words", "times", "example").checkpoint()

    found = learnt.select("topic", "times", F.explode("words").alias("word")).groupBy("topic", "word").agg(F.sum("times").alias("n"))
    typical = (found.join(found.groupBy("word").agg(F.sum("n").alias("everywhere")), "word")
               .withColumn("score", F.col("n") * F.col("n") / F.col("everywhere"))
               .withColumn("place", F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("score"), "word")))
               .filter("place <= 3").groupBy("topic")
               .agg(F.array_sort(F.collect_list(F.struct("place", "word", "n"))).alias("top")))
    about = (learnt.groupBy("topic").agg(F.max_by("example", F.struct("times", "example")).alias("example"), F.sum("times").alias("clauses"))
             .join(typical, "topic")
             .select("topic", F.array_join("top.word", " ").alias("words"), F.btrim("example").alias("example"),
                     (F.col("top")[0]["n"] / F.col("clauses")).alias("cohesion")))
    # Clauses with the same words have the same topic.
    return (said.join(broadcast_if_small(learnt.select("words", "topic"), 100_000), "words")
            .groupBy("tenant_id", "month", "topic", "lead_id").agg(F.count_distinct("message_id").alias("n"))
            .groupBy("tenant_id", "month", "topic").agg(F.sum("n").alias("messages"), F.count("*").alias("leads"))
            .join(about, "topic")
            .select("tenant_id", "month", "topic", "words", "example", "messages", "leads", "cohesion"))
