"""Render canonical turns as training text with a loss mask, and read such text back.

Only built-in functions are used. ``chat_layouts`` makes the canonical turns.
"""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

from presslake.llm.chat_layouts import canonical_turns

# Control strings of widespread chat templates, which a tokenizer may read as special tokens.
RESERVED_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    A control string inside a role or text gets a backslash after its first character, and one
    that has backslashes there already gets one more. No other text changes, no text can forge a
    turn, and taking one backslash away restores the original.
    """

    turn_start: str = "<|start|>"
    text_start: str = "<|message|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = RESERVED_STRINGS
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        openers = {control[:1] for control in self._controls()}
        for control in self._controls():
            if len(control) < 2 or "\\" in control or openers & set(control[1:]):
                raise ValueError(
                    f"{control!r} cannot be escaped: a control string has two characters or more, "
                    "no backslash, and none that opens a control string after its first"
                )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._openers(backslashes="*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._openers(backslashes="+") + r"\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The (role, text) of each turn of a formatted text, as they were given."""

        def read(turn: Column) -> Column:
            body = substr(turn, lit(len(self.turn_start) + 1))
            role, text = (
                substring_index(body, self.text_start, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = split(formatted, re.escape(self.turn_end))
        return transform(F.filter(turns, lambda turn: turn != ""), read)

    def read_loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """The texts under the loss mask, as they were given."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                substr(formatted, span["start"] + 1, span["length"])
            ),
        )

    def _controls(self) -> list[str]:
        return sorted({self.turn_start, self.text_start, self.turn_end, *self.reserved})

    def _openers(self, backslashes: str) -> str:
        """A pattern for the first character of a control string, before so many backslashes."""
        firsts = "".join(
            sorted({re.escape(control[0]) for control in self._controls()})
        )
        rests = "|".join(
            rf"(?<={re.escape(control[0])})\\{backslashes}{re.escape(control[1:])}"
            for control in self._controls()
        )
        return f"([{firsts}])(?={rests})"


def format_chats(
    *sources: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """``format_turns`` over tables of any of the known layouts."""
    turns = reduce(DataFrame.unionByName, map(canonical_turns, sources))
    return format_turns(turns, template, turns_per_part)


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 256
) -> DataFrame:
    """``conv_id``, ``part``, the ``formatted`` text and its ``loss_spans`` for canonical turns.

    A span is the (start, length), in characters from 0, of the text of a trained role's turn.
    A conversation is cut into parts of ``turns_per_part`` turn numbers, so an endless one is
    spread over many tasks. Its parts, joined in order, are the whole formatted conversation.

    Turns of equal number are ordered by role and text. Repeated rows all stay, and so do empty
    and very long texts. Rows without an id form one conversation. No turns give no rows.
    """
    head = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.text_start)
    )
    rendered = turns.select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        "turn",
        "role",
        "text",
        head.alias("head"),
        template.escape(col("text")).alias("body"),
    ).withColumn("rendered", concat("head", "body", lit(template.turn_end)))

    so_far = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    body_end = F.sum(length("rendered")).over(so_far) - len(template.turn_end)
    placed = struct(
        (body_end - length("body")).cast("int").alias("start"),
        length("body").alias("length"),
        col("role").isin(*template.trained_roles).alias("trained"),
        "rendered",
    )
    loss_spans = transform(
        F.filter("turns", lambda turn: turn["trained"]),
        lambda turn: turn.dropFields("trained", "rendered"),
    )
    return (
        rendered.select("conv_id", "part", placed.alias("placed"))
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("placed")).alias("turns"))
        .select(
            "conv_id",
            "part",
            array_join("turns.rendered", "").alias("formatted"),
            loss_spans.alias("loss_spans"),
        )
    )


def audit_chats(parts: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation, counts and digests of what can be read back from its formatted parts.

    ``turns_sha256`` covers each role and text with a line feed after it, and ``loss_sha256`` the
    texts under the loss mask. They equal the digests of the source if nothing was lost or forged.
    SHA-256 cannot be taken in parts, so only this last step holds a whole conversation in a row.
    """
    formatted = col("formatted")
    read_back = parts.select(
        "conv_id",
        struct(
            "part",
            transform(
                template.read_turns(formatted),
                lambda turn: concat_ws("\n", turn["role"], turn["text"], lit("")),
            ).alias("turns"),
            template.read_loss_texts(formatted, col("loss_spans")).alias("trained"),
        ).alias("part"),
        length(formatted).alias("chars"),
    )
    whole = read_back.groupBy("conv_id").agg(
        sort_array(collect_list("part")).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    turns = flatten("parts.turns")
    trained = concat_ws("", flatten("parts.trained"))
    return whole.select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        sha2(concat_ws("", turns), 256).alias("turns_sha256"),
        length(trained).cast("long").alias("loss_chars"),
        sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
