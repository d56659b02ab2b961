"""Chat records of different layouts as one training text with a loss mask.

Records come as instructions with an answer, prompts with a response, or lists of
messages. The paths of the nested fields that a record fills are hashed, and the hash selects
a declared mapping to turns of a role and a text. Turns are then written between
markers. Text that looks like a marker gets a backslash more, and reading takes one away, so any text survives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPENING, CLOSING = "<turn>", "</turn>\n"
TURNS = "array<struct<role: string, text: string>>"


class Messages(NamedTuple):
    """A list of messages; ``roles`` translates role names."""

    name: str
    field: str
    role: str
    text: str
    roles: dict[str, str] = {}

    def required(self) -> list[str]:
        return [self.field]

    def optional(self) -> list[str]:
        return [f"{self.field}[].{self.role}", f"{self.field}[].{self.text}"]

    def turns(self, record: Column, present: set[str]) -> Column:
        def turn(message: Column) -> Column:
            role, text = (
                message[field].cast("string") if path in present else F.lit("")
                for field, path in zip((self.role, self.text), self.optional())
            )
            for name, canonical in self.roles.items():
                role = F.when(role == name, canonical).otherwise(role)
            return _turn(role, text)

        return F.transform(record[self.field], turn)


class Fields(NamedTuple):
    """Single fields for each role; several fields of one role are joined by an empty line."""

    name: str
    parts: tuple[tuple[str, tuple[str, ...]], ...]
    main: str

    def required(self) -> list[str]:
        return [self.main]

    def optional(self) -> list[str]:
        return [field for _, fields in self.parts for field in fields if field != self.main]

    def turns(self, record: Column, present: set[str]) -> Column:
        made = []
        for role, fields in self.parts:
            texts = [record[field].cast("string") for field in fields if field in present]
            if texts:
                made.append(F.when(F.coalesce(*texts).isNotNull(), _turn(F.lit(role), F.concat_ws("\n\n", *texts))))
        return F.filter(F.array(*made), lambda t: t.isNotNull())


LAYOUTS = (
    Messages("messages", "messages", "role", "content"),
    Messages("conversations", "conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    Fields("instruction", (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), "instruction"),
    Fields("prompt and response", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), "prompt"),
    Fields("prompt and completion", (("user", ("prompt",)), ("assistant", ("completion",))), "prompt"),
    Fields("question and answer", (("user", ("question",)), ("assistant", ("answer",))), "question"),
)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


Test = Callable[[Column], Column]


def field_paths(schema: T.StructType, prefix: str = "") -> Iterator[tuple[str, Test]]:
    """Every nested field path of ``schema``, ``[]`` standing for list elements, with a test whether a record fills it."""

    def within(name: str, test: Test) -> Test:
        return lambda record: test(record.getField(name))

    def within_any(name: str, test: Test) -> Test:
        return lambda record: F.exists(record.getField(name), test)

    for field in schema.fields:
        path, kind = prefix + field.name, field.dataType
        yield path, within(field.name, Column.isNotNull)
        if isinstance(kind, T.StructType):
            yield from ((inner, within(field.name, test)) for inner, test in field_paths(kind, f"{path}."))
        elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            yield from ((inner, within_any(field.name, test)) for inner, test in field_paths(kind.elementType, f"{path}[]."))


def _digest(paths: list[str]) -> str:
    return sha256(",".join(sorted(paths)).encode()).hexdigest()


def layout_digests(layouts: tuple = LAYOUTS) -> dict[str, int]:
    """The hash of each set of paths that a layout's records may fill, with the layout's number; the first layout wins."""
    found: dict[str, int] = {}
    for number, layout in enumerate(layouts):
        optional = layout.optional()
        for size in range(len(optional) + 1):
            for filled in combinations(optional, size):
                found.setdefault(_digest([*layout.required(), *filled]), number)
    return found


def canonical_turns(records: DataFrame, layouts: tuple = LAYOUTS) -> DataFrame:
    """``record`` (all the row's columns), ``layout`` (a name) and ``turns`` (role and text) of each record.

    A record's layout is found by the hash of the field paths it fills, among those any layout names; other columns
    don't matter. A record of no known layout keeps its row, with both columns null. A null role
    or text is empty. Repeated records stay; an empty table gives an empty one.
    """
    named = {path for layout in layouts for path in [*layout.required(), *layout.optional()]}
    record = F.col("record")
    packed = records.select(F.struct(*[F.col(f"`{name}`") for name in records.columns]).alias("record"))
    filled = {path: test(record) for path, test in field_paths(records.schema) if path in named}
    fingerprint = F.sha2(F.concat_ws(",", *[F.when(filled[path], path) for path in sorted(filled)]), 256)
    owners = layout_digests(layouts)
    names, turns = [F.lit(None).cast("string")], [F.lit(None).cast(TURNS)]
    for number, layout in enumerate(layouts):
        if set(layout.required()) <= set(filled):
            chosen = F.col("fingerprint").isin([digest for digest, owner in owners.items() if owner == number])
            names.append(F.when(chosen, layout.name))
            turns.append(F.when(chosen, layout.turns(record, set(filled))))
    return packed.withColumn("fingerprint", fingerprint).select(
        "record", F.coalesce(*names).alias("layout"), F.coalesce(*turns).alias("turns")
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn>)", "<$1$2")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def training_segments(turns: Column, learned: str = "assistant") -> Column:
    """Pieces of the training text in order (``text``, ``loss``); the loss counts on the ``learned`` role's texts alone."""

    def segments(turn: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            piece(F.concat(F.lit(OPENING), _escape_role(turn["role"]), F.lit("\n")), F.lit(False)),
            piece(escape(turn["text"]), turn["role"] == learned),
            piece(F.lit(CLOSING), F.lit(False)),
        )

    return F.flatten(F.transform(turns, segments))


def joined(segments: Column) -> Column:
    """The training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) back from a training text."""
    marked = F.filter(F.split(text, CLOSING), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        rest = F.substr(part, F.length(role) + 2)
        return F.struct(_unescape_role(F.substr(role, F.lit(len(OPENING) + 1))).alias("role"), unescape(rest).alias("text"))

    return F.transform(marked, turn)


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record per conversation (``conv_id``, ``messages``) from a table with one row per turn.

    Turns are in order of their number, a null one first, then of role and text; repeated rows are turns of their own.
    Rows without a conversation id are conversations of one turn. A conversation is one training text,
    so it must fit one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    grouped = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    single = rows.filter("conv_id is null").select("conv_id", F.array(turn).alias("turns"))
    messages = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return grouped.union(single).select("conv_id", messages.alias("messages"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``segments``, the training text in pieces with its loss mask, of each conversation."""
    turns = canonical_turns(conversation_records(rows))
    return turns.select(F.col("record.conv_id").alias("conv_id"), training_segments(F.col("turns")).alias("segments"))


def format_report(rows: DataFrame) -> DataFrame:
    """Per conversation: counts and digests of what can be read back from its training text and from under the loss mask."""
    text = format_conversations(rows).select(
        "conv_id",
        joined(F.col("segments")).alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"),
    )
    return text.withColumn("turns", read_turns(F.col("formatted"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
