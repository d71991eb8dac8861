r"""Training text from chats of any layout.

Records come as JSON in many layouts: prompt and completion, instruction, input
and output, or lists of messages. A fingerprint, the hash of those of a record's
nested field paths that some layout knows, selects a declarative mapping that
turns the record into turns of role and text. Further fields do not matter.

Each turn is then written between control strings, with the place of the text
that the loss counts. Control strings inside texts get a backslash after `<`,
one more than they had, so that reading back gives exactly what was written.
Turns are written and read one by one; no conversation is held in memory.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def field_paths(record: object) -> set[str]:
    """The paths of a record's fields and of the fields in its lists; items of a list share one path."""
    found = set()
    for name, value in record.items() if isinstance(record, dict) else ():
        found.add(f".{name}")
        for item in value if isinstance(value, list) else ():
            found.update(f".{name}[].{k}" for k in item) if isinstance(item, dict) else found.add(f".{name}[]")
    return found


def fingerprint(paths: Iterable[str]) -> str:
    """One short hash for a set of field paths, in any order."""
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


#: Layouts by name: the record's field paths; the list of turns, if there is one; and (role, text field) pairs.
#: A role that starts with a dot is itself a field.
LAYOUTS = {
    "turn": ([".role", ".text"], "", [(".role", "text")]),
    "messages": ([".messages[].role", ".messages[].content"], "messages", [(".role", "content")]),
    "speakers": ([".conversations[].from", ".conversations[].value"], "conversations", [(".from", "value")]),
    "completion": ([".prompt", ".completion"], "", [("user", "prompt"), ("assistant", "completion")]),
    "instruction": ([".instruction", ".output"], "", [("user", "instruction"), ("assistant", "output")]),
    "instruction with input": ([".instruction", ".input", ".output"], "", [("user", "instruction"), ("user", "input"), ("assistant", "output")]),
    "question": ([".system", ".question", ".response"], "", [("system", "system"), ("user", "question"), ("assistant", "response")]),
}
KNOWN = {path for paths, _, _ in LAYOUTS.values() for path in paths}
#: What other layouts call the roles; those of plain turns stay as they are.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
#: The layout of each fingerprint seen so far: the one that uses most of its paths, or none.
MAPPINGS: dict[str, str | None] = {}


def layout_of(record: object) -> str | None:
    """The name of a record's layout, looked up by its fingerprint."""
    paths = field_paths(record) & KNOWN
    key = fingerprint(paths)
    if key not in MAPPINGS:
        fitting = [name for name, (needed, _, _) in LAYOUTS.items() if paths.issuperset(needed)]
        MAPPINGS[key] = max(fitting, key=lambda name: len(LAYOUTS[name][0]), default=None)
    return MAPPINGS[key]


def as_text(value: object) -> str:
    """A field as text: nothing for null, JSON for what is no string, and U+FFFD for halves of surrogate pairs."""
    if value is None:
        return ""
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def record_turns(record: str | None) -> tuple[str | None, list[tuple[str, str]]]:
    """The name of a record's layout and its turns as (role, text); no name if it is not valid or not known.

    A turn without one of its fields has an empty one. A list with something
    else than turns in it makes the record invalid.
    """
    try:
        value = json.loads(record or "")
        name = layout_of(value)
        _, turns, fields = LAYOUTS.get(name, ([], "", []))
        items = value[turns] if turns else [value]
        if name is None or not all(isinstance(item, dict) for item in items):
            return None, []
        found = []
        for item in items:
            for role, field in fields:
                role = as_text(item.get(role[1:])) if role[0] == "." else role
                found.append((role if name == "turn" else ROLES.get(role, role), as_text(item.get(field))))
        return name, found
    except (ValueError, RecursionError):  # broken JSON, or nested too deeply to be a chat
        return None, []


def canonical_turns(records: DataFrame) -> DataFrame:
    """conv_id, turn, part, layout, role and text from records(conv_id, turn, record).

    `part` numbers the turns of one record. A record with an unknown layout, or
    none, gives one row without a layout, role and text, so that it can be found.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, turn, record in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "record")), strict=True):
                name, turns = record_turns(record)
                rows += [(conv, turn, k, name, role, text) for k, (role, text) in enumerate(turns or [(None, None)])]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.int32(), *[pa.string()] * 3)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], ["conv_id", "turn", "part", "layout", "role", "text"])
    return records.select("conv_id", "turn", "record").mapInArrow(run, "conv_id long, turn long, part int, layout string, role string, text string")


def formatted(turns: DataFrame) -> DataFrame:
    """Add `piece`, a turn's part of the training text, and the span of `piece` that the loss counts, in code points.

    Only the texts of assistants count; other turns have an empty span.
    """
    escaped = lambda c: F.regexp_replace(F.coalesce(c, F.lit("")), r"<(\\*)\|", r"<\\$1|")
    role = F.replace(F.replace(escaped("role"), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    text = escaped("text")
    head = F.length(role) + len(START) + 1
    return turns.withColumns({
        "piece": F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n")),
        "loss_start": head, "loss_end": F.when(F.col("role") == "assistant", head + F.length(text)).otherwise(head)})


def read_back(pieces: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text under the loss mask, from the written pieces alone.

    turns_sha256 covers role, newline, text, newline of each turn; loss_sha256
    the unescaped text under the mask. Pieces are taken in the order of turn,
    part, role and text. Rows without a conv_id are one conversation.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = object(), None
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def done(rows: list) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True) if rows else [[]] * 6, kinds, strict=True)], columns)

        def closed() -> list:
            return [(now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])] if state else []
        for batch in batches:
            rows = []
            for conv, piece, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "piece", "loss_start", "loss_end")), strict=True):
                if state is None or conv != now:
                    rows += closed()
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, _, text = piece[len(START):-len(END) - 1].partition("\n")
                loss = unescaped(piece[start:end])
                state[0] += 1
                state[1].update(f"{unescaped(role.replace('%0A', chr(10)).replace('%25', '%'))}\n{unescaped(text)}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += len(piece)
            yield done(rows)
        yield done(closed())
    return (pieces.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "role", "text")
            .select("conv_id", "piece", "loss_start", "loss_end")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def unescaped(text: str) -> str:
    """The text as it was before control strings in it were escaped."""
    parts = text.split("<\\")
    return parts[0] + "".join(("<" if x.lstrip("\\").startswith("|") else "<\\") + x for x in parts[1:])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations of turns(conv_id, turn, role, text) and digest what was written."""
    records = turns.select("conv_id", "turn", F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}).alias("record"))
    return read_back(formatted(canonical_turns(records)))
