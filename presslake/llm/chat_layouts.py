"""Normalise chat data to canonical turns, detecting its layout by a fingerprint of field paths.

A layout declares which fields hold a record's roles and texts. The paths it reads, such as
``messages[].role``, are sorted and hashed. A table or a single JSON record is hashed the same way,
using only the paths that a layout reads, and a matching fingerprint selects the mapping. New
layouts therefore need no parsing code, and unrelated fields are ignored.

Canonical turns are rows of ``conv_id``, ``turn``, ``role`` and ``text``.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    exists,
    lit,
    nullif,
    posexplode,
    sha2,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from presslake.llm.expressions import null_to_empty

# Reads the value at a dotted path in a record, as a "string", a "long" or an "array".
Reader = Callable[[Column, str, str], Column]

# Maps role names used by other datasets to the canonical roles.
ROLE_ALIASES = {
    "bot": "assistant",
    "gpt": "assistant",
    "human": "user",
    "model": "assistant",
}


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role. Its non-empty fields are joined by a blank line."""

    role: str
    fields: tuple[str, ...]
    only_with_text: bool = False

    def paths(self) -> set[str]:
        return set(self.fields)

    def turns(self, record: Column, read: Reader) -> Column:
        texts = (
            nullif(read(record, field, "string"), lit("")) for field in self.fields
        )
        turns = F.array(_turn(lit(self.role), concat_ws("\n\n", *texts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.only_with_text
            else turns
        )


@dataclass(frozen=True)
class Messages:
    """An array of turns, each with its own role field."""

    array: str
    role: str
    text: str

    def paths(self) -> set[str]:
        return {f"{self.array}[].{self.role}", f"{self.array}[].{self.text}"}

    def turns(self, record: Column, read: Reader) -> Column:
        aliases = create_map(
            *(lit(name) for pair in ROLE_ALIASES.items() for name in pair)
        )

        def to_turn(message: Column) -> Column:
            role = read(message, self.role, "string")
            role = coalesce(try_element_at(aliases, role), role)
            return _turn(role, read(message, self.text, "string"))

        return coalesce(
            transform(read(record, self.array, "array"), to_turn), F.array()
        )


@dataclass(frozen=True)
class NumberedTurn:
    """A record that holds a single turn with an explicit turn number."""

    number: str
    role: str
    text: str

    def paths(self) -> set[str]:
        return {self.number, self.role, self.text}

    def turns(self, record: Column, read: Reader) -> Column:
        role, text = (read(record, field, "string") for field in (self.role, self.text))
        return F.array(_turn(role, text, read(record, self.number, "long")))


@dataclass(frozen=True)
class Layout:
    """The ordered parts that produce a record's turns, and its optional top-level fields."""

    name: str
    parts: tuple[Turn | Messages | NumberedTurn, ...]
    optional: tuple[str, ...] = ("system",)

    def paths(self) -> set[str]:
        return set(self.optional).union(*(part.paths() for part in self.parts))

    def fingerprints(self) -> list[str]:
        """Return one fingerprint for each subset of the optional paths."""
        return [
            fingerprint(self.paths() - set(missing))
            for count in range(len(self.optional) + 1)
            for missing in combinations(self.optional, count)
        ]

    def turns(self, record: Column, read: Reader) -> Column:
        return concat(*(part.turns(record, read) for part in self.parts))


_SYSTEM = Turn("system", ("system",), only_with_text=True)


def _exchange_layout(user_field: str, assistant_field: str) -> Layout:
    parts = (
        _SYSTEM,
        Turn("user", (user_field,)),
        Turn("assistant", (assistant_field,)),
    )
    return Layout(f"{user_field}-{assistant_field}", parts)


LAYOUTS = (
    Layout("turn-rows", (NumberedTurn("turn", "role", "text"),), optional=()),
    Layout("messages", (_SYSTEM, Messages("messages", "role", "content"))),
    Layout("from-value", (_SYSTEM, Messages("conversations", "from", "value"))),
    Layout(
        "instruction",
        (
            _SYSTEM,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
        optional=("system", "input"),
    ),
    Layout(
        "instruction-context",
        (
            _SYSTEM,
            Turn("user", ("instruction", "context")),
            Turn("assistant", ("response",)),
        ),
        optional=("system", "context"),
    ),
    _exchange_layout("prompt", "completion"),
    _exchange_layout("prompt", "response"),
    _exchange_layout("question", "answer"),
)


def fingerprint(paths: Iterable[str]) -> str:
    """Return an order-independent hash of the field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the path of every leaf field in a schema. ``[]`` denotes array elements."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from field_paths(
                field.dataType, f"{prefix}.{field.name}".removeprefix(".")
            )
    elif isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, f"{prefix}[]")
    else:
        yield prefix


def detect_layout(schema: StructType, layouts: Sequence[Layout] = LAYOUTS) -> Layout:
    """Return the first layout that matches the schema's fingerprint, or raise ``ValueError``."""
    paths = set(field_paths(schema))
    for layout in layouts:
        if fingerprint(paths & layout.paths()) in layout.fingerprints():
            return layout
    raise ValueError(f"no layout reads the fields {sorted(paths)}")


def canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Convert a table with a ``conv_id`` and the fields of one layout to canonical turns.

    A null role or text becomes empty, and a null turn number becomes 0. Null ids and duplicate rows
    are preserved. A null or empty array yields no turns. Columns outside the layout are ignored.
    """
    layout = detect_layout(records.schema, layouts)
    missing = [
        lit(None).alias(name) for name in layout.optional if name not in records.columns
    ]
    struct_df = records.select(struct("*", *missing).alias("record"))
    turns = layout.turns(col("record"), _read_struct)
    return _explode_turns(struct_df.select("record.conv_id", turns.alias("turns")))


def read_json_records(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse mixed-layout JSON strings into ``conv_id``, ``record``, ``layout`` and ``turns``.

    Each record is fingerprinted by its keys, including those with null values. Null, malformed and
    unrecognised records are preserved, with null ``layout`` and ``turns``.
    """
    parsed = col("parsed")
    name = coalesce(
        *(when(_has_fingerprint(parsed, spec), spec.name) for spec in layouts)
    )
    turns = coalesce(
        *(
            when(col("layout") == spec.name, spec.turns(parsed, _read_json))
            for spec in layouts
        )
    )
    return (
        records.select("conv_id", "record", try_parse_json("record").alias("parsed"))
        .withColumn("layout", name)
        .select("conv_id", "record", "layout", turns.alias("turns"))
    )


def json_to_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return canonical turns for the records that ``read_json_records`` recognises."""
    return _explode_turns(read_json_records(records, layouts))


def _turn(role: Column, text: Column, turn_number: Column | None = None) -> Column:
    turn_number = lit(None).cast("long") if turn_number is None else turn_number
    role = null_to_empty(role)
    text = null_to_empty(text)
    return struct(turn_number.alias("turn"), role.alias("role"), text.alias("text"))


def _explode_turns(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        "conv_id", posexplode("turns").alias("place", "one")
    ).select(
        col("conv_id").cast("long"),
        coalesce("one.turn", "place").alias("turn"),
        "one.role",
        "one.text",
    )


def _read_struct(record: Column, path: str, kind: str) -> Column:
    for name in path.split("."):
        record = record[name]
    return record if kind == "array" else record.try_cast(kind)


def _read_json(record: Column, path: str, kind: str) -> Column:
    return try_variant_get(
        record, f"$.{path}", "array<variant>" if kind == "array" else kind
    )


def _has_path(record: Column, path: str) -> Column:
    array, separator, subpath = path.partition("[].")
    if separator:
        return exists(
            _read_json(record, array, "array"), lambda item: _has_path(item, subpath)
        )
    return _read_json(record, path, "variant").isNotNull()


def _has_fingerprint(record: Column, layout: Layout) -> Column:
    present_paths = (
        when(_has_path(record, path), path) for path in sorted(layout.paths())
    )
    return sha2(concat_ws("\n", *present_paths), 256).isin(layout.fingerprints())
