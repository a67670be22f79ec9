"""Chat records of many layouts turned into one text format.

A record's layout is told by its fingerprint: a hash of the sorted paths of its fields, nested ones
included. Each known fingerprint selects a declarative mapping to canonical turns, so records of
different origin can share one table. Turns are then written with markers that texts cannot imitate.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from gridweave.llm.common import map_texts

#: A turn is written as <|role|>text<|end|>. A backslash in ``<|`` keeps texts from imitating it.
END = "<|end|>"
_ESCAPE, _UNESCAPE = r"<(\\*\|)", re.compile(r"<\\(\\*\|)")
_TURN = re.compile(r"<\|([^|]*)\|>(.*?)<\|end\|>", re.DOTALL)
#: The role whose texts a model learns to write.
LEARNED = "assistant"


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """The sorted paths of all fields in a type; ``[]`` stands for the elements of an array."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    if isinstance(kind, StructType):
        return sorted(p for f in kind for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name))
    return [prefix]


def _column(path: str) -> str:
    """The column that a path begins with."""
    return path.split(".")[0].split("[")[0]


def fingerprint(paths: list[str]) -> str:
    """The hash of a record layout."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Mapping:
    """How a layout's fields become turns.

    Either ``turns`` lists (role, field) pairs, or ``each`` names an array whose elements have the fields
    ``role`` and ``text``, or every record is one turn with those fields and its place in ``order``.
    """

    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...] = ()
    each: str = ""
    role: str = ""
    text: str = ""
    order: str = ""


#: The layouts known. Fields that no mapping names, such as ids, are not part of the fingerprint.
MAPPINGS = (
    Mapping(("prompt", "response"), turns=(("user", "prompt"), ("assistant", "response"))),
    Mapping(("prompt", "completion"), turns=(("user", "prompt"), ("assistant", "completion"))),
    Mapping(("question", "answer"), turns=(("user", "question"), ("assistant", "answer"))),
    Mapping(("instruction", "output"), turns=(("user", "instruction"), ("assistant", "output"))),
    Mapping(("instruction", "input", "output"), turns=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Mapping(("system", "prompt", "response"), turns=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Mapping(("messages[].role", "messages[].content"), each="messages", role="role", text="content"),
    Mapping(("conversations[].from", "conversations[].value"), each="conversations", role="from", text="value"),
    Mapping(("turn", "role", "text"), role="role", text="text", order="turn"),
)
#: Other names of the three roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _turns(mapping: Mapping) -> Column:
    """A record's turns by one mapping: an array of (turn, role, text)."""
    none = F.lit("")

    def turn(number: Column, role: Column, text: Column) -> Column:
        return F.struct(number.cast("long").alias("turn"), F.coalesce(role, none).alias("role"), F.coalesce(text, none).alias("text"))

    if mapping.turns:
        every = [turn(F.lit(i), F.lit(role), F.col(f"`{field}`")) for i, (role, field) in enumerate(mapping.turns)]
        optional = [i for i, (_, field) in enumerate(mapping.turns) if field == "input"]
        return F.filter(F.array(*every), lambda t: ~(t["turn"].isin(optional) & (t["text"] == ""))) if optional else F.array(*every)
    if mapping.each:
        names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        return F.transform(F.col(f"`{mapping.each}`"), lambda t, i: turn(i, F.coalesce(names[F.coalesce(t[mapping.role], none)], t[mapping.role]), t[mapping.text]))
    return F.array(turn(F.col(mapping.order), F.col(mapping.role), F.col(mapping.text)))


def canonical_turns(records: DataFrame, id_col: str) -> DataFrame:
    """(conv_id, turn, role, text): the turns of ``records``, each by the mapping that its own layout selects.

    A table may hold records of several layouts, each with the other layouts' fields null. A record's fingerprint is
    that of its filled fields; one with a field missing takes the mapping that fits it best. Columns of no known layout are
    ignored; a table without a known layout is an error that names its fields. A null text or role is empty. Records of the
    instruction layouts leave out an empty input.
    """
    paths = [p for p in field_paths(records.schema) if _column(p) != id_col]
    fitting = [m for m in MAPPINGS if set(m.paths) <= set(paths)]
    if not fitting:
        raise ValueError(f"no mapping for records with the fields {', '.join(paths)}")
    filled = {p: F.col(f"`{_column(p)}`").isNotNull() for p in sorted({p for m in fitting for p in m.paths})}
    own = F.substring(F.sha2(F.array_join(F.array_compact(F.array(*[F.when(there, F.lit(p)) for p, there in filled.items()])), "\n"), 256), 1, 16)
    # The most filled fields, then the fewest missing ones, then the first mapping.
    fits = [F.struct(sum((F.when(filled[p], 1).otherwise(0) for p in m.paths), F.lit(0)).alias("filled"), F.lit(-len(m.paths)).alias("fields"), F.lit(-i).alias("place"))
            for i, m in enumerate(fitting)]
    known = F.coalesce(*[F.when(own == fingerprint(list(m.paths)), i) for i, m in enumerate(fitting)], -F.array_max(F.array(*fits))["place"])
    chosen = records.select(F.col(f"`{id_col}`").alias("_id"), *{_column(p): F.col(f"`{_column(p)}`") for p in filled}.values(), known.alias("_mapping"))
    turns = F.coalesce(*[F.when(F.col("_mapping") == i, _turns(m)) for i, m in enumerate(fitting)])
    return chosen.select(F.col("_id").alias("conv_id"), F.explode(turns).alias("t")).select("conv_id", "t.turn", "t.role", "t.text")


def formatted_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_end): every turn as text with its markers.

    A conversation's text is its turns' in order, so one of any length is never held whole. The loss
    mask covers an assistant's text, without markers: code points ``loss_start`` to ``loss_end`` of
    ``formatted``, equal for other roles.
    """
    role = F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\p"))
    marked = turns.select("conv_id", "turn", "role", F.concat(F.lit("<|"), role, F.lit("|>")).alias("opening"), F.regexp_replace("text", _ESCAPE, r"<\\$1").alias("body"))
    start, learned = F.length("opening"), F.col("role") == LEARNED
    return marked.select("conv_id", "turn", F.concat("opening", "body", F.lit(END)).alias("formatted"), start.cast("long").alias("loss_start"),
                         (start + F.when(learned, F.length("body")).otherwise(0)).cast("long").alias("loss_end"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted text: the inverse of the formatting."""
    return [(re.sub(r"\\(.)", lambda m: "|" if m[1] == "p" else m[1], role), unescaped(body)) for role, body in _TURN.findall(text)]


def unescaped(text: str) -> str:
    """A text, or a part of one between turns' markers, as it was before formatting."""
    return _UNESCAPE.sub(r"<\1", text)


def read_back(formatted: DataFrame) -> DataFrame:
    """What each conversation says when read back from its formatted turns, as counts and digests.

    Gives (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars). Turns go by
    number, unnumbered ones first, equal numbers by their text. Sorted turns stream through running
    digests, so a conversation of any length needs no more memory than one turn.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def done(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        def result() -> tuple:
            n, said, chars, learned, length = state
            return now[0], n, said.hexdigest(), chars, learned.hexdigest(), length

        for batch in batches:
            kinds, rows = [batch.schema.types[0], pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()], []
            for conv, text, start, end in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
                if now != (conv,):
                    if now:
                        rows.append(result())
                    now, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, body in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{body}\n".encode())
                learned = unescaped(text[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            if rows:
                yield done(rows)
        if now:
            yield done([result()])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return map_texts(ordered, step, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
