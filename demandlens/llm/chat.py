"""Chat records of many layouts turned into one, and formatted for training.

A record's layout is recognised by a hash of its nested field paths, as far as any
mapping names them.  The hash selects a declarative mapping that says where the
turns are.  Turns are then written with markers; marker-like strings inside texts
are escaped, and reading the text back restores them.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    With ``role`` and ``text`` (field names) turns are objects, in the array
    ``turns`` or, without it, the record itself.  Otherwise ``fields`` names the
    fields of each turn in order, with the role that they stand for; several
    fields of a turn are joined by an empty line.  ``roles`` renames roles.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        """The field paths of a record of this layout."""
        if self.fields:
            return {name for _, names in self.fields for name in names}
        inside = f"{self.turns}[]." if self.turns else ""
        return {inside + self.role, inside + self.text} | ({self.turns} if self.turns else set())

    def canonical(self, record: dict) -> list[dict[str, str | None]]:
        """The turns of a record of this layout."""
        if self.fields:
            return [{"role": role, "text": "\n\n".join(_text(record[n]) or "" for n in names)}
                    for role, names in self.fields]
        said = [(_text(turn.get(self.role)), _text(turn.get(self.text)))
                for turn in (record[self.turns] if self.turns else [record])]
        return [{"role": self.roles.get(role, role), "text": text} for role, text in said]


def _text(value: object) -> str | None:
    """A JSON value as text: strings as they are, null as None, others as JSON."""
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    # JSON can spell half a character, which no text can hold.
    return text if text.isascii() else re.sub("[\ud800-\udfff]", "\ufffd", text)


_SHARED = {"human": "user", "gpt": "assistant"}
LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("shared chat", turns="conversations", role="from", text="value", roles=_SHARED),
    Layout("message", role="role", text="content"),
    Layout("shared message", role="from", text="value", roles=_SHARED),
    Layout("prompt and response", fields=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("prompt and completion", fields=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction", fields=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("instruction with input", fields=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("prompt", fields=(("user", ("prompt",)),)),
    Layout("completion", fields=(("assistant", ("completion",)),)),
)


def field_paths(value: object, prefix: str = "") -> set[str]:
    """The nested field paths of a JSON value; ``[]`` stands for the elements of an array."""
    if isinstance(value, dict):
        return {path for name, inner in value.items()
                for path in ({prefix + name} | field_paths(inner, f"{prefix}{name}."))}
    if isinstance(value, list):
        return {path for inner in value for path in field_paths(inner, f"{prefix.removesuffix('.')}[].")}
    return set()


def fingerprint(paths: set[str]) -> int:
    """A signed 64-bit hash of field paths."""
    return int.from_bytes(xxhash.xxh64_digest("\n".join(sorted(paths))), "big", signed=True)


def canonical_turns(records: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout``, ``fingerprint`` and ``turns`` (role and text) of a JSON column.

    Fields that no layout names are ignored.  Records of an unknown layout have a null
    ``layout`` and no turns; their ``fingerprint``, a hash of all their field paths,
    tells which mapping is missing.  Nulls and texts that aren't JSON have neither.
    Turns may be of any length.  Columns with the three names are replaced.
    """
    named = {path for layout in layouts for path in layout.paths()}
    mappings = {fingerprint(layout.paths()): layout for layout in layouts}

    def convert(records: pd.Series) -> pd.DataFrame:
        out = []
        for record in records:
            try:
                value = json.loads(record) if record is not None else None
                paths = field_paths(value)
            except (ValueError, RecursionError):
                value = None
            if value is None:
                out.append((None, None, []))
                continue
            layout = mappings.get(fingerprint(paths & named)) if isinstance(value, dict) else None
            try:
                turns = layout.canonical(value) if layout else []
            except (AttributeError, KeyError):  # an element without the fields of the others
                layout, turns = None, []
            out.append((layout and layout.name, fingerprint(paths), turns))
        return pd.DataFrame(out, columns=["layout", "fingerprint", "turns"]).astype({"fingerprint": "object"})

    own = [c for c in records.columns if c not in ("layout", "fingerprint", "turns")]
    found = F.pandas_udf(convert, f"layout string, fingerprint long, turns {TURNS}")(F.col(column))
    return records.select(F.struct(*own).alias("row"), found.alias("found")).select("row.*", "found.*")


TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that chat templates use as markers: an opening bracket and what follows.
_MARKER = r"(\||/?s>|/?INST\])"
_READ = re.compile(r"([<\[])(\\*)\\" + _MARKER)


def escaped(text: Column) -> Column:
    """A text whose marker-like strings have one more backslash after the bracket."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARKER, r"$1$2\\$3")


def unescaped(text: str) -> str:
    """The text as it was before ``escaped``."""
    return _READ.sub(r"\1\2\3", text)


def format_turns(role: Column, text: Column) -> Column:
    """A turn as it enters the training text, and where the model learns from it.

    Returns ``formatted`` with ``loss_start`` and ``loss_stop``, code points around
    the text of an assistant's turn (equal for others).  A conversation is its
    formatted turns one after another.  Null roles and texts are empty.
    """
    head = F.concat(F.lit(TURN), escaped(F.coalesce(role, F.lit(""))), F.lit(TEXT))
    body = escaped(F.coalesce(text, F.lit("")))
    stop = F.length(head) + F.when(role == "assistant", F.length(body)).otherwise(0)
    return F.struct(F.concat(head, body, F.lit(END)).alias("formatted"), F.length(head).alias("loss_start"),
                    stop.alias("loss_stop"))


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and text of a formatted turn."""
    role, _, text = formatted.removeprefix(TURN).removesuffix(END).partition(TEXT)
    return unescaped(role), unescaped(text)


def format_conversations(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training text of ``records(conv_id, turn, record)``, one row per turn, and what has none.

    ``record`` is JSON of any known layout and may hold one turn or a whole
    conversation.  The first result has ``conv_id``, ``turn``, ``place`` (within the
    record), ``formatted``, ``loss_start`` and ``loss_stop``.  The second has
    ``conv_id``, ``turn``, ``record`` and ``fingerprint`` of the other records: those of
    an unknown layout, nulls and texts that aren't JSON.  Null ids and turn numbers
    are kept, and repeated rows come back as often as they went in.
    """
    read = canonical_turns(records.select("conv_id", "turn", "record"))
    turns = read.select("conv_id", "turn", F.posexplode("turns").alias("place", "said"))
    formatted = turns.select("conv_id", "turn", "place", format_turns(F.col("said.role"), F.col("said.text")).alias("out"))
    return (formatted.select("conv_id", "turn", "place", "out.*"),
            read.where("layout is null").select("conv_id", "turn", "record", "fingerprint"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What every formatted conversation says, read back from its training text.

    Returns per ``conv_id``: ``n_turns``, ``turns_sha256`` (over role and text, each
    with a line break), ``loss_chars`` and ``loss_sha256`` (over the text that the
    model learns from) and ``formatted_chars``.  Turns pass by in order and only
    hashes are kept, so a conversation may be of any length.  Rows without a
    ``conv_id`` are one conversation; turns without a number come first.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            done = []
            for conv_id, formatted, start, stop in zip(*[column.to_pylist() for column in batch.columns]):
                if state is None or conv_id != state[0]:
                    if state:
                        done.append(state)
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(formatted)
                learnt = unescaped(formatted[start:stop])
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(learnt)
                state[4].update(learnt.encode())
                state[5] += len(formatted)
            yield table(done)
        if state:
            yield table([state])

    def table(states: list[list]) -> pa.RecordBatch:
        rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in state] for state in states]
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return (formatted.repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "place", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_stop")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long"))
