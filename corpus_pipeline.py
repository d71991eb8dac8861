"""From raw documents to padded training batches, in five stages.

Documents that fail the quality rules go; of near duplicates one stays;
documents that repeat a benchmark go; personal data is masked; what is left is
packed into batches, text included. Each stage's result is written as Parquet
below the cluster's shared folder and read again as the next one's documents.

All stages decide row by row and keep every column of the documents, whatever
its name; only the last one adds columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatfunnel.llm.decontamination import with_overlap
from chatfunnel.llm.near_duplicates import near_duplicates
from chatfunnel.llm.packing import packed
from chatfunnel.llm.private_data import without_private_data
from chatfunnel.llm.quality_rules import judged, trusted_documents
from chatfunnel.session import run_folder

#: A benchmark item with fewer words, such as `yes`, is everyday language: a document that holds it has not repeated the benchmark.
SHORTEST_ITEM = 8
#: Column for row numbers while a stage works.
ROW = "row of the table"


def numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number for each row, which two reads of the same files agree on. Ids may be missing or repeated."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def beside(docs: DataFrame, name: str, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `judge` leaves of the documents, which needs the column `name` for itself; one that they have is set aside."""
    aside = f"{name} of the documents"
    return judge(docs.withColumnRenamed(name, aside)).drop(name).withColumnRenamed(aside, name).select(docs.columns)


def well_written(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = trusted_documents(spark, base_dir)
    return beside(docs, "quality", lambda x: judged(x, trusted).where("quality.kept"))


def distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, the first in the table, of each group of near duplicates. Those without words all stay."""
    rows = numbered(docs)
    copies = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias(ROW))
    return rows.join(copies, ROW, "left_anti").select(docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str, shortest: int = SHORTEST_ITEM) -> DataFrame:
    """Documents that repeat neither ten words in a row of a benchmark item nor a whole item of `shortest` to nine words."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return beside(docs, "overlap", lambda x: with_overlap(x, items, shortest=shortest).where(F.size("overlap.spans") == 0))


def anonymous(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with personal data masked, and their number of characters, if they have one, brought up to date."""
    found = beside(docs, "private", without_private_data)
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def batches(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with n_tokens, bucket, padded_length, batch and slot: their place in the padded batches. Columns of these names are replaced."""
    rows = numbered(docs)
    places = packed(rows, key=ROW)
    return rows.drop(*[c for c in places.columns if c != ROW]).join(places, ROW).drop(ROW)


STAGES = [
    ("quality rules", well_written),
    ("near duplicates", distinct),
    ("benchmark decontamination", free_of_benchmarks),
    ("personal data", anonymous),
    ("packing", batches),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, and return what remains with its place in the batches."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
