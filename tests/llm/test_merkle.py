"""Merkle manifests against a plain tree built in memory, on rows made up for the test."""

from hashlib import sha256

import pytest

from chatfunnel.llm import merkle

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, received string, node string, tree string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def climbed(nodes):
    """The root, and for each node its siblings on the way there."""
    paths, level, places = [[] for _ in nodes], nodes, list(range(len(nodes)))
    while len(level) > 1:
        for path, p in zip(paths, places):
            run = p // 8 * 8
            path.append((level[run:p], level[p + 1:run + 8]))
        level, places = [h(*level[i:i + 8]) for i in range(0, len(level), 8)], [p // 8 for p in places]
    return level[0], paths


def expected(rows):
    langs = {}
    for row in rows:
        langs.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row, row[4]), leaf(row, row[5])))
    langs = [sorted(langs[k]) for k in sorted(langs, key=lambda k: (k is not None, (k or "").encode()))]
    trees = [climbed([x[2] for x in leaves]) for leaves in langs]
    root, tops = climbed([t[0] for t in trees])
    for leaves, (subroot, paths), top in zip(langs, trees, tops):
        for (known, doc_id, original, received), path in zip(leaves, paths):
            folded = received
            for left, right in path + top:
                folded = h(*left, folded, *right)
            yield doc_id if known else None, original, subroot, root, h(*[x for pair in path + top for side in pair for x in side]), folded, folded == root


@pytest.mark.parametrize("languages", [1, 3, 11])
def test_matches_a_tree_in_memory(spark, languages):
    names = [None, "", "é", "en", "EN", "z"] + [f"l{i}" for i in range(9)]
    sizes = [70, 1, 9, 600, 8, 2, 64, 65, 3, 1, 1]
    rows = [(100 * k + i * 7 % 601, None if i % 5 else "s", names[k], i, f"Text {i}", f"Text {i}" if i % 3 else f"text {i}", "x", "y")
            for k in range(languages) for i in range(sizes[k])]
    rows += [(None, None, None, None, None, None, None, None), (5, "s", None, 1, None, "", "x", "y"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    got = merkle.verified(docs, height=1)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected(rows), key=repr)


def test_whole_superblocks(spark):
    rows = [(i, "s", "en", 1, str(i), str(i), "", "") for i in range(1200)]
    got = merkle.verified(spark.createDataFrame(rows, COLUMNS))
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows))


def test_single_document_and_empty_table(spark):
    rows = [(1, None, None, None, "a", "b", None, None)]
    assert list(map(tuple, merkle.verified(spark.createDataFrame(rows, COLUMNS)).collect())) == list(expected(rows))
    assert merkle.verified(spark.createDataFrame([], COLUMNS)).count() == 0
