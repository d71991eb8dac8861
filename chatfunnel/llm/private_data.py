"""Personal data in documents: fixed patterns, and a skip-chain random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
A conditional random field then labels every other long identifier as a secret,
an account number or public. Equal values of a document share one node, however
many there are and however far apart: a key that is introduced as a password
once is found wherever it returns. Neighbours and similar values are linked, and
loopy belief propagation makes the labels of a document agree.

Weights and link strengths are learnt from identifiers whose label is clear, by
counts over all documents. Each worker handles one slice of texts at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatfunnel.llm import hashing

PATTERN_KINDS = ("email", "ip", "card", "phone")
LEARNT_KINDS = ("public", "secret", "account")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: A word with a digit; it starts at the word's start, so that long words cost linear time.
IDENTIFIER = re.compile(r"(?<![^\x20\x09-\x0D])[^0-9\x20\x09-\x0D]*+[0-9][^\x20\x09-\x0D]*")
CORE = re.compile(r"[0-9A-Za-z_-]+")
#: What follows a part that only names a value, as in `key=...` or `"key":...`.
ASSIGNED = re.compile(r"[\"']?[:=]")
INTRODUCED = re.compile(r"(?:token|key|secret|passw(?:or)?d|pwd)\W{0,4}\Z", re.IGNORECASE)
#: What is assigned to a password or token is a secret, with or without digits.
VALUE = r"[^\s\"'&,;<>]{5,}[0-9A-Za-z_=/+-]"
ASSIGNED_SECRET = re.compile(rf"(?:secret|token|passw(?:or)?d|passphrase|pwd)[\"']?\s?[:=]\s?[\"']?({VALUE})", re.IGNORECASE)
#: Other identifiers with fewer characters are public.
SHORTEST = 8
#: Weights before any evidence, by feature and learnt kind, then of agreeing neighbours and similar values.
PRIOR = np.array([[2, -2, -2], [-1, -1, 4], [-1, 2, -2], [-1, 2, -1], [-1, 3, 0], [0, 1, -2], [1, -1, -1]], float)
AGREEMENT = (0.3, 2.0)
SPANS = "array<struct<kind:string,start:int,end:int>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(x) for x in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of each pattern's matches, leftmost first and without overlap within a kind."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (match := DOMAIN.match(text, at)):
            found.append((start, 0, last := match.end()))
        at = text.find("@", at + 1)
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x[-4:]) < 256 for x in m[0].split("."))]
        for kind, pattern, low, high in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
            for match in pattern.finditer(text):
                digits = "".join(DIGIT.findall(match[0]))
                if low <= len(digits) <= high and (kind == 3 or passes_luhn(digits)):
                    found.append((match.start(), kind, match.end()))
    return sorted(found)


class Field(NamedTuple):
    """The identifiers of some texts: feature bits and clear label (or -1) of each value; row, start, end, value and whether a pattern covers it of each place; links."""

    nodes: np.ndarray
    places: np.ndarray
    neighbours: np.ndarray
    repeats: np.ndarray


def candidates(word: str) -> list[re.Match]:
    """The parts of a word that may be identifiers: all with a digit, and the longest part if it is no name of a value."""
    parts = [(m, bool(DIGIT.search(m[0]))) for m in CORE.finditer(word)]
    longest = max((m for m, digit in parts if digit or not ASSIGNED.match(word, m.end())), key=lambda m: len(m[0]), default=None)
    return [m for m, digit in parts if digit or m is longest]


def identifier_places(text: str) -> list[tuple[int, int, bool]]:
    """Start and end of all that may be an identifier, and whether its value is assigned to a secret's name somewhere in the text."""
    assigned = {m.span(1) for m in ASSIGNED_SECRET.finditer(text)}
    if assigned:
        values = {text[start:end] for start, end in assigned}
        assigned |= {m.span() for pattern in (CORE, re.compile(VALUE)) for m in pattern.finditer(text) if m[0] in values}
    places = [(start, end, True) for start, end in assigned]
    if DIGIT.search(text):
        places += [(w.start() + c.start(), w.start() + c.end(), False) for w in IDENTIFIER.finditer(text) for c in candidates(w[0])]
    found: list[tuple[int, int, bool]] = []
    for place in sorted(places, key=lambda x: (x[0], -x[1], not x[2])):
        if not found or place[1] > found[-1][1]:
            found.append(place)
    return found


def identifiers(texts: list[str], patterns: list[list[tuple[int, int, int]]]) -> Field:
    """The field over all identifiers. Values are equal but for case and marks; similar ones differ in the last two characters."""
    nodes, places, neighbours, repeats = [], [], [], []
    for row, (text, spans) in enumerate(zip(texts, patterns, strict=True)):
        known: dict[str, int] = {}
        similar: dict[str, int] = {}
        last_end, last, taken = -9, -1, iter([*spans, (len(text) + 1, 0, len(text) + 1)])
        span = next(taken)
        for start, end, assigned in identifier_places(text):
            name = text[start:end].replace("-", "").replace("_", "").lower()
            if len(name) < SHORTEST and not assigned:
                continue
            while span[2] <= start:
                span = next(taken)
            covered = span[1] if span[0] < end else -1
            numeric, long = name.isdigit(), len(name) >= 14
            introduced = assigned or bool(INTRODUCED.search(text, max(0, start - 24), start))
            node = known.setdefault(name, len(nodes))
            if node == len(nodes):
                hexadecimal = not set(name) - set("0123456789abcdef")
                bits = [True, numeric and 14 <= len(name) <= 19, not numeric and long, hexadecimal and not numeric and long, False, len(name) >= 32, not long]
                nodes.append([sum(1 << i for i, x in enumerate(bits) if x), -1 if long and covered < 0 else 0])
                repeats += [(x, node) for x in {known.get(name[:-2]), similar.get(name), similar.get(name[:-2])} - {None}]
                similar[name[:-2]] = node
            if introduced:
                nodes[node][0] |= 1 << 4
            # One clear place speaks for the value everywhere: an introduced secret before a card number before public.
            if introduced and covered < 0 and (assigned or not numeric):
                nodes[node][1] = 1
            elif covered == 2 and nodes[node][1] != 1:
                nodes[node][1] = 2
            elif covered < 0 and long and nodes[node][1] == 0:
                nodes[node][1] = -1
            places.append((row, start, end, node, covered >= 0))
            if 0 <= start - last_end <= 2 and last != node:
                neighbours.append((last, node))
            last_end, last = end, node
    shaped = lambda x, n: np.array(x, np.int64).reshape(-1, n)
    return Field(shaped(nodes, 2), shaped(places, 5), shaped(neighbours, 2), shaped(repeats, 2))


def features(bits: np.ndarray) -> np.ndarray:
    """Feature bits as a matrix of 0 and 1."""
    return (bits[:, None] >> np.arange(len(PRIOR)) & 1).astype(float)


def fitted(bits: np.ndarray, labels: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Feature weights that fit clear labels, each combination weighted by the root of its count, near the prior."""
    weights, inputs, target = PRIOR.copy(), features(bits), np.eye(3)[labels]
    mass = np.sqrt(counts)[:, None] / max(1.0, np.sqrt(counts).sum())
    for _ in range(steps):
        scores = np.exp((s := inputs @ weights) - s.max(1, keepdims=True)) if len(bits) else target
        weights += inputs.T @ (mass * (target - scores / scores.sum(1, keepdims=True))) - 0.02 * (weights - PRIOR)
    return weights


def link_strength(counts: np.ndarray, prior: float) -> float:
    """How strongly linked values share a label, from how often clear labels meet (3 by 3) against chance, near the prior."""
    total = counts.sum()
    if not total:
        return prior
    agree, chance = np.trace(counts) / total, (counts.sum(0) * counts.sum(1)).sum() / total ** 2
    odds = lambda p: np.log((total * p + 1) / (total * (1 - p) + 1))
    return float(np.clip((100 * prior + total * (odds(agree) - odds(chance))) / (100 + total), 0, 3))


def beliefs(field: Field, weights: np.ndarray, agreement: tuple[float, float] = AGREEMENT, rounds: int = 12) -> np.ndarray:
    """The most likely label of every value, by loopy belief propagation over all links at once."""
    own = features(field.nodes[:, 0]) @ weights
    clear = field.nodes[:, 1] >= 0
    own[clear] += 6 * np.eye(3)[field.nodes[clear, 1]]
    links = np.concatenate([field.neighbours, field.repeats])
    strength = np.repeat(agreement, [len(field.neighbours), len(field.repeats)])
    source, target = np.concatenate([links, links[:, ::-1]]).T
    strength = np.concatenate([strength, strength])[:, None, None] * np.eye(3)
    back = np.roll(np.arange(len(source)), len(links))
    messages = np.zeros((len(source), 3))

    def gathered() -> np.ndarray:
        return own + np.stack([np.bincount(target, messages[:, k], len(own)) for k in range(3)], 1)
    for _ in range(rounds if len(links) else 0):
        new = np.logaddexp.reduce((gathered()[source] - messages[back])[:, :, None] + strength, axis=1)
        messages = (messages + new - new.mean(1, keepdims=True)) / 2
    return gathered().argmax(1)


def learnt_weights(docs: DataFrame) -> tuple[np.ndarray, tuple[float, float]]:
    """Weights and link strengths from the clear identifiers of all documents; only counts of their combinations travel."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, "text"):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            field = identifiers(texts, [pattern_spans(x) for x in texts])
            # A link is written as -1 or -2, by its kind, and three times one label plus the other.
            pairs = [field.nodes[links, 1] for links in (field.neighbours, field.repeats)]
            bits = [field.nodes[:, 0], *[np.full(len(x), -1 - k) for k, x in enumerate(pairs)]]
            labels = [field.nodes[:, 1], *[np.where((x >= 0).all(1), 3 * x[:, 0] + x[:, 1], -1) for x in pairs]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(bits)), pa.array(np.concatenate(labels))], ["bits", "label"])
    rows = docs.select("text").mapInArrow(run, "bits long, label long").where("label >= 0").groupBy("bits", "label").count().orderBy("bits", "label").collect()
    links = np.zeros((2, 9))
    for bits, label, n in rows:
        if bits < 0:
            links[-1 - bits, label] = n
    weights = fitted(*(np.array([r[k] for r in rows if r[0] >= 0], np.int64) for k in range(3)))
    return weights, tuple(link_strength(x.reshape(3, 3), prior) for x, prior in zip(links, AGREEMENT, strict=True))


def with_private_spans(docs: DataFrame) -> DataFrame:
    """Add `private` to documents: the kind, start and end of each span, in code points, ordered by start.

    Kinds are email, ip, card and phone from patterns, and secret and account
    from the random field, which never touches a pattern's span. Null and empty
    texts have none. A column of the name `private` is replaced.
    """
    weights, agreement = learnt_weights(docs)
    kinds = (*PATTERN_KINDS, *LEARNT_KINDS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, "text"):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            spans = [pattern_spans(x) for x in texts]
            field = identifiers(texts, spans)
            labels = beliefs(field, weights, agreement)
            for row, start, end, node, covered in field.places.tolist():
                if labels[node] and not covered:
                    spans[row].append((start, len(PATTERN_KINDS) + int(labels[node]), end))
            found = [[{"kind": kinds[k], "start": start, "end": end} for start, k, end in sorted(x)] for x in spans]
            yield batch.set_column(batch.schema.get_field_index("private"), "private", pa.array(found, SPANS_ARROW))
    docs = docs.withColumn("private", F.lit(None).cast(SPANS))
    return docs.mapInArrow(run, docs.schema)


def masked(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans take the first one's."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"<{span['kind']}>"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def without_private_data(docs: DataFrame) -> DataFrame:
    """Documents with personal data masked in `text`; all other columns as they are."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [masked(t, s) if s else t for t, s in zip(batch.column("text").to_pylist(), batch.column("private").to_pylist(), strict=True)]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string())).drop_columns(["private"])
    found = with_private_spans(docs)
    return found.mapInArrow(run, found.drop("private").schema)


def private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many spans of each kind every document holds, and where."""
    found = with_private_spans(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    by_pattern = F.filter("private", lambda x: x["kind"].isin(*PATTERN_KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("private", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(counted, (*PATTERN_KINDS, *LEARNT_KINDS[1:])), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("private")).alias("spans"))
