"""A Merkle manifest of a corpus: one root that vouches for every document.

Each document is a leaf. The leaves of a language, in the order of their ids,
are hashed together eight at a time until one node is left; the languages'
nodes are hashed together the same way. Whoever holds a document, its proof and
the root can tell whether the document is the one that the manifest was made of.

Leaves are dealt out in superblocks of 512 neighbours. Each reduces to one
node, and those nodes form a tree 512 times smaller, which is dealt out the
same way. On the way back every superblock meets the nodes beside its own path,
the outer nodes, in a cogroup: one task finishes its subtree, joins the inner
and outer parts of the proofs, and folds what was received up to the root.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatfunnel.llm.ranking import ranked
from chatfunnel.session import broadcast_if_small

FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Languages whose sizes are broadcast at most; a corpus with more of them joins the sizes by shuffle.
LANGUAGES = 100_000


def leaf_digest(**replaced: Column) -> Column:
    """The hash of a document's fields, each with its length in bytes before it, so that no two documents read alike."""
    values = [replaced.get(c, F.col(c)).cast("string") for c in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in values]), 256)


def digest(*parts: str) -> str:
    """The hash of hexadecimal digests in a row."""
    return sha256("".join(parts).encode()).hexdigest()


def layers(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """All levels of one superblock's subtree, in a tree of `size` nodes: one node is left at the end."""
    found = [nodes]
    for _ in range(height):
        if size > 1:
            found.append([digest(*found[-1][i:i + FAN_OUT]) for i in range(0, len(found[-1]), FAN_OUT)])
        size = math.ceil(size / FAN_OUT)
    return found


def siblings(subtree: list[list[str]], place: int) -> Iterator[tuple[str, str]]:
    """For each level above a node: the digests to its left and to its right in its run."""
    for level in subtree[:-1]:
        run = place // FAN_OUT * FAN_OUT
        yield "".join(level[run:place]), "".join(level[place + 1:run + FAN_OUT])
        place //= FAN_OUT


def _reduced(height: int):
    """A superblock's own node, as a node of the tree above."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        first, block = group.iloc[0], FAN_OUT ** height
        top = layers(group["node"].tolist(), int(first["size"]), height)[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "size": [math.ceil(first["size"] / block)], "place": [first["place"] // block], "node": [top]})
    return run


def _joined(height: int):
    """Nodes with all siblings up to the root: their own superblock's, then the outer ones."""
    def run(group: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        group, above = group.sort_values("place"), outer.iloc[0]
        subtree = layers(group["node"].tolist(), int(group["size"].iloc[0]), height)
        paths = [[*siblings(subtree, i)] for i in range(len(group))]
        return pd.DataFrame({"tree": group["tree"], "place": group["place"], "root": above["root"],
                             "left": [[x for x, _ in path] + list(above["left"]) for path in paths],
                             "right": [[x for _, x in path] + list(above["right"]) for path in paths]})
    return run


def _proved(height: int):
    """Leaves with the hash of their proof, and the root that the received document leads to."""
    def run(group: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        group, above = group.sort_values("place"), outer.iloc[0]
        subtree = layers(group["node"].tolist(), int(group["size"].iloc[0]), height)
        beyond = list(zip(above["left"], above["right"], strict=True))
        proofs, roots = [], []
        for place, node in enumerate(group["received"]):
            path = [*siblings(subtree, place), *beyond]
            proofs.append(digest(*[x for pair in path for x in pair]))
            for left, right in path:
                node = digest(left, node, right)
            roots.append(node)
        return pd.DataFrame({"doc_id": group["doc_id"].astype("Int64"), "leaf": group["node"], "subroot": above["subroot"], "root": above["root"],
                             "proof_sha256": proofs, "folded_root": roots})
    return run


def _by_block(nodes: DataFrame, height: int):
    return nodes.groupBy("tree", F.expr(f"place div {FAN_OUT ** height}"))


def with_siblings(nodes: DataFrame, height: int) -> DataFrame:
    """For each node (tree, size, place, node): tree, place, its tree's root, and the siblings left and right of its path there."""
    return (_by_block(nodes, height).cogroup(outer_nodes(nodes, height).groupBy("tree", "place"))
            .applyInPandas(_joined(height), "tree long, place long, root string, left array<string>, right array<string>"))


def outer_nodes(nodes: DataFrame, height: int) -> DataFrame:
    """What `with_siblings` returns, for the superblocks of the nodes."""
    above = _by_block(nodes, height).applyInPandas(_reduced(height), "tree long, size long, place long, node string").checkpoint()
    if above.where("size > 1").isEmpty():
        none = F.array().cast("array<string>")
        return above.select("tree", "place", F.col("node").alias("root"), none.alias("left"), none.alias("right"))
    return with_siblings(above, height).checkpoint()


def verified(docs: DataFrame, height: int = 3) -> DataFrame:
    """Documents that were received again, checked against a manifest of the originals.

    `docs` has doc_id, source, lang, n_chars and text, and in `received` the
    text as it came back. Returns doc_id, leaf, subroot (of the language), root,
    proof_sha256, folded_root and verified for each row. A null field differs
    from an empty one. Rows that share a language and id are leaves of their
    own, in the order of their digests; rows without an id come first. An empty
    table has no root and gives no rows. A superblock spans `height` levels.
    """
    leaves = ranked(docs.select("lang", "doc_id", leaf_digest().alias("node"), leaf_digest(text=F.col("received")).alias("received")),
                    "lang", "doc_id", "node", "received").drop("before").checkpoint()
    languages = leaves.groupBy(F.col("lang").alias("language")).agg(F.min("rank").alias("tree"), F.count("*").alias("size"))
    leaves = (leaves.join(broadcast_if_small(languages, LANGUAGES), F.col("lang").eqNullSafe(F.col("language")))
              .select("tree", "size", (F.col("rank") - F.col("tree")).alias("place"), "node", "received", "doc_id"))
    within = outer_nodes(leaves, height)
    tops = ranked(within.groupBy("tree").agg(F.first("root").alias("node")), "tree").select("tree", F.col("rank").alias("place"), "node").checkpoint()
    top = tops.select(F.lit(0).cast("long").alias("tree"), F.lit(tops.count()).cast("long").alias("size"), "place", "node")
    beyond = with_siblings(top, height).select("place", F.col("root").alias("top"), F.col("left").alias("top_left"), F.col("right").alias("top_right"))
    outer = (within.join(tops.select("tree", F.col("place").alias("language")), "tree")
             .join(beyond.withColumnRenamed("place", "language"), "language")
             .select("tree", "place", F.col("root").alias("subroot"), F.col("top").alias("root"),
                     F.concat("left", "top_left").alias("left"), F.concat("right", "top_right").alias("right")))
    return (_by_block(leaves, height).cogroup(outer.groupBy("tree", "place"))
            .applyInPandas(_proved(height), "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
            .withColumn("verified", F.col("folded_root") == F.col("root")))
