"""Chat formatting: turns with typed content parts become one training string per conversation.

A turn's parts are flattened in order: text is escaped, and every image, audio or document part leaves
a placeholder and an attachment record with its reference and its expanded token count. Everything is
a column expression, so the whole step runs inside Spark's own operators.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TYPE = "array<struct<kind:string,text:string,ref:string,units:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of the output, and how many tokens a unit of an attachment expands to.

    ``foreign`` lists control strings of tokenizers that read the output later; they are escaped in
    texts too, so no text can forge a turn there. Each control string starts with a character that
    occurs nowhere else in any of them, and none holds a backslash.
    """

    turn: str = "<|turn|>"
    says: str = "<|says|>"
    part: str = "<|part|>"
    done: str = "<|done|>"
    foreign: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>", "<|im_start|>", "<|im_end|>")
    tokens_per_unit: Mapping[str, int] = field(
        default_factory=lambda: {"image": 256, "audio": 25, "document": 512}
    )
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        heads = {c[0] for c in self.controls}
        if any("\\" in c or heads & set(c[1:]) for c in self.controls):
            raise ValueError("a control string holds a backslash or another one's first character")

    def placeholder(self, kind: str) -> str:
        return f"<|{kind}|>"

    @property
    def controls(self) -> tuple[str, ...]:
        own = (self.turn, self.says, self.part, self.done)
        return own + self.foreign + tuple(self.placeholder(k) for k in self.tokens_per_unit)

    def _pattern(self, slashes: str) -> str:
        heads = "".join(re.escape(h) for h in sorted({c[0] for c in self.controls}))
        tails = "|".join(re.escape(t) for t in sorted({c[1:] for c in self.controls}))
        return rf"([{heads}]){slashes}({tails})"

    def escape(self, text: Column) -> Column:
        """Put a backslash behind the first character of every control string in ``text``."""
        return F.regexp_replace(text, self._pattern(r"(\\*)"), r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        """The inverse of ``escape`` for any text."""
        return F.regexp_replace(text, self._pattern(r"\\(\\*)"), "$1$2$3")


def text_parts(text: Column) -> Column:
    """A single text part, for tables whose turns hold plain text. NULL text counts as empty."""
    return F.array(
        F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                 F.lit(None).cast("int").alias("units"))
    )


def _is_attachment(part: Column, template: ChatTemplate) -> Column:
    return F.coalesce(part["kind"].isin(*template.tokens_per_unit), F.lit(False))


def flatten_parts(parts: Column, template: ChatTemplate) -> Column:
    """The turn's body: escaped texts and placeholders in their order, with a separator between parts."""
    def visit(part: Column) -> Column:
        text = template.escape(F.coalesce(part["text"], F.lit("")))
        return F.when(_is_attachment(part, template), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(text)

    return F.coalesce(F.array_join(F.transform(parts, visit), template.part), F.lit(""))


def attachments(parts: Column, template: ChatTemplate) -> Column:
    """One record per attachment: kind, reference and the tokens that its placeholder expands to."""
    per_unit = F.create_map(*[F.lit(x) for pair in template.tokens_per_unit.items() for x in pair])
    found = F.filter(F.coalesce(parts, F.array().cast(PART_TYPE)), lambda p: _is_attachment(p, template))
    return F.transform(
        found,
        lambda p: F.struct(
            p["kind"].alias("kind"), p["ref"].alias("ref"),
            (F.coalesce(p["units"], F.lit(1)).cast("long") * per_unit[p["kind"]]).alias("tokens"),
        ),
    )


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format every conversation of ``turns`` (conv_id, turn, role, parts) into one row.

    Returns conv_id, ``segments`` (text and whether it counts for the loss, in order), ``formatted``
    (all segments joined), ``attachments`` in order of their placeholders and ``attachment_tokens``.
    Turns are ordered by turn, then role, then content, so ties and repeated rows, which are kept,
    have one defined order; NULL turns come first. A NULL role or text counts as empty, a part of an
    unknown kind as text. Turns with a NULL conv_id form one conversation. Other columns are ignored.
    """
    t = template or ChatTemplate()
    role = F.coalesce(F.col("role"), F.lit(""))
    rows = turns.select(
        F.col("conv_id"),
        F.struct(
            F.col("turn"), role.alias("role"), flatten_parts(F.col("parts"), t).alias("body"),
            attachments(F.col("parts"), t).alias("attached"),
        ).alias("said"),
    )
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    segments = F.flatten(F.transform(
        F.col("said"),
        lambda s: F.array(
            _segment(F.concat(F.lit(t.turn), t.escape(s["role"]), F.lit(t.says)), F.lit(False)),
            _segment(s["body"], s["role"].isin(*t.loss_roles)),
            _segment(F.lit(t.done), F.lit(False)),
        ),
    ))
    attached = F.flatten(F.transform(F.col("said"), lambda s: s["attached"]))
    return (
        talks.select("conv_id", segments.alias("segments"), attached.alias("attachments"))
        .select(
            "conv_id", "segments",
            F.array_join(F.col("segments")["text"], "").alias("formatted"),
            "attachments",
            F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
        )
    )


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _said(body: Column, template: ChatTemplate) -> Column:
    """All text parts of a turn's body, joined; each is unescaped by itself, as parts may meet to form a control string."""
    attached = [template.placeholder(k) for k in template.tokens_per_unit]
    texts = F.filter(F.split(body, re.escape(template.part)), lambda p: ~p.isin(*attached))
    return F.array_join(F.transform(texts, template.unescape), "")


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """Parse a formatted string back into its turns: an array of role and text (of all text parts)."""
    t = template or ChatTemplate()

    def turn(said: Column) -> Column:
        halves = F.split(said, re.escape(t.says))
        return F.struct(
            t.unescape(F.substring(halves[0], len(t.turn) + 1, 2**31 - 1)).alias("role"),
            _said(halves[1], t).alias("text"),
        )

    pieces = F.split(formatted, re.escape(t.done))
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def loss_text(segments: Column, template: ChatTemplate | None = None) -> Column:
    """The text parts under the loss mask, unescaped and joined in order, without separators and placeholders."""
    t = template or ChatTemplate()
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _said(s["text"], t)), "")


def conversation_digests(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format plain-text ``conversations`` (conv_id, turn, role, text) and check the output by digests.

    All figures are read back from the formatted strings: the number of turns, the hash of roles and
    texts, and the length and hash of the text that counts for the loss.
    """
    turns = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    said = format_conversations(turns, template).select(
        "conv_id", read_turns(F.col("formatted"), template).alias("turns"),
        loss_text(F.col("segments"), template).alias("loss"), F.length("formatted").alias("chars"),
    )
    lines = F.transform("turns", lambda s: F.concat(s["role"], F.lit("\n"), s["text"], F.lit("\n")))
    return said.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
