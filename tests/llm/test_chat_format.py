"""Chat formatting: exact round trips and layouts, on chats made up for the test."""

import hashlib
import json
import random

from chatfunnel.llm import chat_format


def expected(rows):
    chats = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        chats.setdefault(conv, []).append((role or "", text or ""))
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    return [(conv, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss := "".join(t for r, t in turns if r == "assistant")), sha(loss))
            for conv, turns in chats.items()]


def test_reading_back_gives_what_was_written(spark):
    random.seed(12)
    pieces = ["<", "|", "\\", "im_end|>", chat_format.START, chat_format.END, "\n", "assistant", "é", "𝒳", " ", "%0A"]
    rows = [(random.randrange(20), k, random.choice(["user", "assistant", "sys\ntem%", "<|x"]), "".join(random.choices(pieces, k=random.randrange(9)))) for k in range(300)]
    rows += [(None, 1, "user", "a"), (None, None, None, None), (50, 1, "assistant", None), (50, 1, "assistant", None), (51, 2, None, "")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, piece int").repartition(5)
    got = [tuple(r)[:5] for r in chat_format.conversation_digests(turns).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0


def test_layouts_lead_to_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "a"}, {"content": "b", "role": "assistant"}]},
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]},
        {"completion": "b", "prompt": "a"}, {"instruction": "a", "output": "b"},
    ]
    texts = [*map(json.dumps, records), '{"other": 1}', "not json", None, "[]", "3"]
    table = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "conv_id long, turn long, record string")
    got = {}
    for r in chat_format.canonical_turns(table).orderBy("conv_id", "part").collect():
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got == {i: [("user", "a"), ("assistant", "b")] if i < 4 else [(None, None)] for i in range(9)}


def test_further_fields_do_not_matter():
    for name, (paths, turns, _) in chat_format.LAYOUTS.items():
        fields = {p.rsplit(".", 1)[1]: "x" for p in paths}
        record = {turns: [fields | {"name": "n"}, fields]} if turns else fields
        want = chat_format.record_turns(json.dumps(record))
        assert want[0] == name and want[1]
        assert chat_format.record_turns(json.dumps(record | {"id": 5, "category": ["a", {"text": 1}], "meta": {"role": "x"}})) == want
    assert chat_format.record_turns('{"prompt": "a", "completion": "b", "text": "ab"}') == ("completion", [("user", "a"), ("assistant", "b")])


def test_odd_records_are_read_or_reported(spark):
    records = {
        '{"messages": [{"role": "assistant"}, {"role": "user", "content": "a"}]}': [("assistant", ""), ("user", "a")],
        '{"messages": [{"role": 7, "content": [1, "é"]}]}': [("7", '[1, "é"]')],
        '{"role": "user", "text": "a\\ud800b"}': [("user", "a\ufffdb")],
        '{"role": "bot", "text": "a"}': [("bot", "a")], '{"from": "bot"}': [(None, None)],
        '{"messages": ["a", {"role": "user", "content": "a"}]}': [(None, None)], '{"messages": {"role": "user", "content": "a"}}': [(None, None)],
        '{"role": "user", "text": ' + "[" * 200_000 + "]" * 200_000 + "}": [(None, None)],
    }
    table = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string").selectExpr("conv_id", "0L as turn", "record")
    got = {}
    for r in chat_format.canonical_turns(table).orderBy("conv_id", "part").collect():
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got == dict(enumerate(records.values()))
