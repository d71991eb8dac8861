"""Personal data search, on texts made up for the test; no name, number or key in it is real."""

import os
import random
import re

import numpy as np
import pytest

from chatfunnel.llm import private_data

KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
PATTERNS = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
)


def luhn(digits):
    total = 0
    for i, x in enumerate(reversed(digits)):
        x = int(x) * (1 + i % 2)
        total += x - 9 if x > 9 else x
    return total % 10 == 0


def brute(text):
    return sorted((m.start(), k, m.end()) for k, (p, fits) in enumerate(PATTERNS) for m in re.finditer(p, text) if fits(m[0]))


def test_patterns_match_plain_regular_expressions():
    random.seed(11)
    pieces = ["a", "x_y", "@", "@b.c", ".", "-", " ", "+1", "(234)", "255", "256", "1.2.3.4", "4111111111111111", "4111 1111-1111 1111", "00", "é", "%", "5" * 9]
    for _ in range(20000):
        text = "".join(random.choices(pieces, k=random.randrange(9)))
        assert private_data.pattern_spans(text) == brute(text), text


def test_long_texts_take_linear_time():
    for unit in ("a", "1", "1.", "@", "a@", "+1", "a1 ", "1-"):
        text = unit * (200_000 // len(unit))
        private_data.identifiers([text], [private_data.pattern_spans(text)])


def test_repeated_secret_is_found_without_its_introduction(spark):
    rows = [(1, f'the token = "{KEY}" and later, far away, {KEY}!'), (2, "version 2.0 of 2024, call me"), (3, None), (4, ""),
            (5, "pay 4111 1111 1111 1111 or +1 (234) 555-0000 x.y@z.org"), (None, "10.0.0.1"), (2, "version 2.0 of 2024, call me")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, private string")
    got = [(r.doc_id, [(s.kind, (r.text or "")[s.start:s.end]) for s in r.private]) for r in private_data.with_private_spans(docs).collect()]
    assert sorted(got, key=repr) == sorted([
        (1, [("secret", KEY), ("secret", KEY)]), (2, []), (2, []), (3, []), (4, []), (None, [("ip", "10.0.0.1")]),
        (5, [("card", "4111 1111 1111 1111"), ("phone", "+1 (234) 555-0000"), ("email", "x.y@z.org")])], key=repr)
    masked = {r.doc_id: r.text for r in private_data.without_private_data(docs).collect()}
    assert masked[1] == 'the token = "<secret>" and later, far away, <secret>!'
    assert masked[5] == "pay <card> or <phone> <email>" and masked[3] is None


def test_every_secret_of_a_word_is_found(spark):
    other = KEY[::-1]
    texts = [f'{{"token":"{KEY}","refresh":"{other}"}}', f"https://a.b/c?token={KEY}&key={other}", "password=hunter42", "aws_secret_access_key=wJ4lrX9a0b1c2d3e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in private_data.without_private_data(docs).orderBy("doc_id").collect()] == [
        '{"token":"<secret>","refresh":"<secret>"}', "https://a.b/c?token=<secret>&key=<secret>", "password=<secret>", "aws_secret_access_key=<secret>"]


@pytest.mark.parametrize("value", ["Qx7Lm2Rt9Zk4Wp8V", "correcthorsebatterystaple", "abc123", "Kd9/x+77fa=="])
def test_every_repeat_of_a_secret_is_masked(spark, data_root, value):
    """With the weights that real documents give, a password introduced once is masked wherever it returns."""
    learnt = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    texts = {-n: f"password: {value}" + f" and then {value}, as said" * n for n in (1, 2, 5, 50)}
    docs = learnt.unionByName(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    got = {r.doc_id: r.text for r in private_data.without_private_data(docs).where("doc_id < 0").collect()}
    assert got == {i: x.replace(value, "<secret>") for i, x in texts.items()}


def test_link_strength_follows_clear_labels():
    assert private_data.link_strength(np.zeros((3, 3)), 2.0) == 2.0
    assert private_data.link_strength(np.diag([500, 400, 100]), 0.3) > 2
    assert private_data.link_strength(np.full((3, 3), 1000), 2.0) < 0.1


def test_longest_part_without_a_digit_stays_a_candidate():
    held = lambda word: [m[0] for m in private_data.candidates(word)]
    assert held("K7MDENG/bPxRfiCYEXAMPLEKEY") == ["K7MDENG", "bPxRfiCYEXAMPLEKEY"]
    assert held('"long_name_of_it":"a1"') == ["a1"]


def test_links_carry_labels():
    text = f"{'ab12' * 5} x password: {'ab12' * 4}ab99"
    field = private_data.identifiers([text], [[]])
    alone = field._replace(repeats=field.repeats[:0])
    weights = private_data.PRIOR.copy()
    weights[2:4, 1] -= 1.5
    assert private_data.beliefs(alone, weights).tolist() == [0, 1]
    assert private_data.beliefs(field, weights).tolist() == [1, 1]


def test_empty_table(spark):
    assert private_data.with_private_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_report_counts_each_kind(spark, tmp_path):
    rows = [(1, "x.y@z.org and 10.0.0.1"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in private_data.private_data(spark, str(tmp_path)).collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].spans) == (1, 1, 0, "email:0:9,ip:14:22")
    assert (got[2].n_email, got[2].spans) == (0, "")
