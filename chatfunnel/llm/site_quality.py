"""Document quality from the text and from the site it comes from.

A logistic regression on words judges each document alone. Its probabilities,
summed per site and per section of a site, give each section a share of good
documents. The shares are posteriors: a section leans on its site, and a site on
the whole corpus, the more so the fewer documents it has. How much is learnt
from the spread of the shares. A document's log odds are then shifted by how
far its section, without the document itself, is from the corpus.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents that the regression is fitted on at most, in the order of a hash of their ids.
FIT_ROWS = 20_000
FEATURES = 1 << 18


def text_features(text: Column) -> Column:
    """A text's distinct words and signs, lower-cased, its frequent stems, and marks for its shares of repeated words and capitals.

    The first five letters stand for a stem, in any language; a stem is frequent
    if three distinct words have it.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|[^\s\p{L}\p{N}]+"), F.lit(0))
    repeated = F.size(F.array_distinct(words)) * 10 / F.greatest(F.size(words), F.lit(1))
    capitals = F.regexp_count(text, F.lit(r"\p{Lu}")) * 10 / F.greatest(F.length(text), F.lit(1))
    distinct = F.array_distinct(words)
    stems = F.sort_array(F.transform(F.filter(distinct, lambda w: F.length(w) > 5), lambda w: F.substring(w, 1, 5)))
    frequent = F.get(F.transform(F.array(stems), lambda x: F.array_distinct(F.filter(x, lambda w, i: w == F.get(x, i + 2)))), F.lit(0))
    return F.concat(distinct, F.transform(frequent, lambda w: F.concat(w, F.lit("-"))), *[F.array(F.concat(F.lit(name), F.floor(x).cast("string"))) for name, x in (("distinct share ", repeated), ("capital share ", capitals))])


def fitted_judge(docs: DataFrame, labels: DataFrame) -> PipelineModel | None:
    """The regression for P(good) from `labels(doc_id, good)`, both kinds with equal weight; none if the labels are all alike."""
    chosen = (labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS))
    counts = HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features")
    rows = counts.transform(docs.join(F.broadcast(chosen), "doc_id").select("label", text_features(F.coalesce("text", F.lit(""))).alias("words"))).select("label", "features").checkpoint()
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(n) < 2:
        return None
    rows = rows.withColumn("weight", F.when(F.col("label") == 1, n[0.0]).otherwise(n[1.0]) * 2.0 / sum(n.values()))
    regression = LogisticRegression(weightCol="weight", maxIter=40, regParam=0.0005, standardization=False, aggregationDepth=2)
    return PipelineModel([counts, regression.fit(rows)])


def log_odds(share: Column) -> Column:
    """The log odds of a share, kept finite."""
    share = F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(share / (1 - share))


def prior_strength(groups: DataFrame, n: str, share: str, parent: str) -> float:
    """How many documents the parent's share is worth, by the method of moments; `share` varies around `parent`."""
    row = groups.where(f"{n} > 1").agg(
        F.sum(F.col(n) * F.pow(F.col(share) - F.col(parent), 2)).alias("spread"), F.sum(n).alias("n"), F.count("*").alias("groups"),
        F.sum(F.col(n) * F.col(parent) * (1 - F.col(parent))).alias("noise")).first()
    if not row["n"] or not row["noise"]:
        return 10.0
    mean_noise = row["noise"] / row["n"]
    between = (row["spread"] - row["groups"] * mean_noise) / row["n"]
    return min(1e4, max(2.0, mean_noise / between - 1)) if between > 0 else 1e4


def site_judged(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """doc_id, text_score, site_share, section_share, score and kept for every row of `docs`.

    `labels` has doc_id and good (boolean; null is no label, and of several the
    worst counts). `text_score` is P(good) by the text alone, `score` with the
    site's evidence; a document is kept from 0.5 on. Null texts read as empty
    ones, null sites and sections as groups of their own. Labels that are
    missing or all alike teach nothing, and all documents are kept.
    """
    judge = fitted_judge(docs, labels)
    rows = docs.select("doc_id", F.col(site).alias("site"), F.col(section).alias("section"), text_features(F.coalesce("text", F.lit(""))).alias("words"))
    p = F.lit(0.5) if judge is None else F.get(vector_to_array("probability"), F.lit(1))
    rows = (rows if judge is None else judge.transform(rows)).select("doc_id", "site", "section", p.alias("p")).checkpoint()
    overall = rows.agg(F.avg("p").alias("p")).first()["p"] or 0.5
    sections = rows.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("total")).checkpoint()
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("total").alias("site_total")).withColumn("overall", F.lit(overall))
    strength = prior_strength(sites.withColumn("share", F.col("site_total") / F.col("site_n")), "site_n", "share", "overall")
    sites = sites.withColumn("site_share", (F.col("site_total") + strength * overall) / (F.col("site_n") + strength)).select(F.col("site").alias("of_site"), "site_share")
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("of_site"))).drop("of_site")
    strength = prior_strength(sections.withColumn("share", F.col("total") / F.col("n")), "n", "share", "site_share")
    sections = sections.withColumnsRenamed({"site": "of_site", "section": "of_section"})
    share = (F.col("total") - F.col("p") + strength * F.col("site_share")) / (F.col("n") - 1 + strength)
    score = 1 / (1 + F.exp(-(log_odds(F.col("p")) + log_odds(F.col("section_share")) - log_odds(F.lit(overall)))))
    return (rows.join(sections, F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section")))
            .withColumn("section_share", share).withColumn("score", score)
            .select("doc_id", F.col("p").alias("text_score"), "site_share", "section_share", "score", (F.round("score", 9) >= 0.5).alias("kept")))


def site_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every document; good ones are labelled well written and not toxic."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return site_judged(spark.read.parquet(f"{base_dir}/documents.parquet"), labels)
