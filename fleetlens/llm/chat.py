"""Chat formatting with relational operations: one training string per conversation and its loss mask.

Template: ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.  Adjacent turns of one role
share a block; ``<|im_sep|>`` stands between their texts.  Inside roles and texts a backslash is written twice
and ``<|`` becomes ``<\\|``, so control strings never occur there and the original comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: Roles whose texts the model learns to write.
LEARNED_ROLES = ("assistant",)


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|\n])", "$1")


def escape_role(role: Column) -> Column:
    """Escaped role; a newline inside it is escaped too, since a newline ends the role."""
    return F.replace(escape(role), F.lit("\n"), F.lit("\\\n"))


def format_conversations(
    turns: DataFrame, learned_roles: tuple[str, ...] = LEARNED_ROLES,
    conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` text and ``pieces``.

    ``pieces`` is an array of (``piece`` string, ``learned`` boolean) whose strings make up ``formatted``;
    ``learned`` marks the texts under the loss mask.  Turns are sorted by number, then role, then text, so
    ties have a fixed order; rows that repeat are turns of their own; turns with a NULL number come first;
    NULL roles and texts are empty; an empty table gives an empty result.  Other columns are ignored.
    """
    turn_struct = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    collected = turns.groupBy(F.col(conversation).alias(conversation)).agg(
        F.sort_array(F.collect_list(turn_struct)).alias("_turns")
    )

    def pieces(t: Column, i: Column) -> Column:
        before = F.get(F.col("_turns"), i - 1)["role"]
        after = F.get(F.col("_turns"), i + 1)["role"]
        head = F.when(before.eqNullSafe(t["role"]), F.lit(SEPARATOR)).otherwise(
            F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n"))
        )
        tail = F.when(after.eqNullSafe(t["role"]), F.lit("")).otherwise(F.lit(END))
        return F.array(
            F.struct(head.alias("piece"), F.lit(False).alias("learned")),
            F.struct(escape(t["text"]).alias("piece"), t["role"].isin(*learned_roles).alias("learned")),
            F.struct(tail.alias("piece"), F.lit(False).alias("learned")),
        )

    cut = collected.select(conversation, F.flatten(F.transform("_turns", pieces)).alias("pieces"))
    return cut.select(conversation, F.array_join("pieces.piece", "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """Turns (``role``, ``text``) that a formatted string holds, as they were before formatting."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        # the role ends at the first newline that is not escaped
        role = F.regexp_extract(block, r"^<\|im_start\|>((?:[^\\\n]|\\[\\|\n])*+)\n", 1)
        texts = F.split(F.substring(block, F.length(role) + len(START) + 2, F.length(block)), r"<\|im_sep\|>")
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learned(pieces: Column) -> Column:
    """All text under the loss mask, joined without separators, as it was before formatting."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["learned"]), lambda p: unescape(p["piece"])), "")


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Round-trip digests: what a reader gets back from the formatted strings and loss masks."""
    read = formatted.select(
        conversation, "formatted", read_turns(F.col("formatted")).alias("_turns"), read_learned(F.col("pieces")).alias("_learned")
    )
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        conversation,
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("_learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
