"""Chat formatting with prefix-target expansion: one training example per assistant turn."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgrank.session import get_shuffle_partitions


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Within a role or text, these markers and the ``reserved`` strings are escaped by inserting a
    backslash after the first character, so ``</s>`` becomes ``<\\/s>``. Already escaped occurrences
    get an additional backslash, which keeps escaping reversible. All other text is unchanged.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    # Control strings from other common templates, which a tokenizer may treat as special tokens.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self._controls()}
        for control in self._controls():
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(f"{control!r} cannot be escaped unambiguously")

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return F.regexp_replace(text, f"({self._opener()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, rf"({self._opener()})\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs."""

        def parse_turn(turn: Column) -> Column:
            content = F.substr(turn, F.lit(len(self.turn_start) + 1))
            return F.struct(
                self.unescape(F.substring_index(content, self.role_end, 1)).alias(
                    "role"
                ),
                self.unescape(F.substring_index(content, self.role_end, -1)).alias(
                    "text"
                ),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def _opener(self) -> str:
        """Return a regex matching the first character of a control string at any escape depth."""
        return "|".join(
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self._controls()
        )


DEFAULT_TEMPLATE = ChatTemplate()


def expand_examples(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    keep_tails: bool = False,
    chars_per_task: int = 2**26,
) -> DataFrame:
    """Expand ``(conv_id, turn, role, text)`` rows into one example per ``assistant`` turn.

    Each example contains the reply and all preceding turns, with loss computed on the reply only.
    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form a single
    conversation. Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows
    are kept as separate turns. Other columns are ignored, and empty input returns no rows.

    The last example contains the full conversation, so each conversation must fit in one string.
    Long conversations expand to far more data, so their examples are distributed across tasks.

    Args:
        keep_tails: If a conversation does not end with an assistant turn, add an example with the
            full conversation and an empty loss span, so that every turn appears in the output.
        chars_per_task: Approximate limit on the characters a task writes for one conversation.

    Returns:
        ``conv_id``, ``n_turns``, ``is_whole`` (whether the example includes all turns), ``text``,
        and the loss mask as the half-open range ``[loss_start, loss_end)`` in 0-based code points.
    """
    is_reply = F.col("role") == "assistant"
    loss_end = F.col("stop") - len(template.turn_end)
    target = F.struct(
        "n_turns",
        "is_whole",
        "stop",
        (loss_end - F.when(is_reply, F.col("body_chars")).otherwise(0)).alias(
            "loss_start"
        ),
        loss_end.alias("loss_end"),
    )
    is_target = is_reply | (F.col("is_whole") & F.lit(keep_tails))
    conversations = (
        _render_turns(turns, template)
        .groupBy("conv_id")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("n_turns", "piece")))["piece"], ""
            ).alias("whole"),
            F.sort_array(F.collect_list(F.when(is_target, target))).alias("targets"),
        )
    )
    chunks = _split_long_conversations(conversations, chars_per_task)
    return chunks.select("conv_id", "whole", F.inline("targets")).select(
        "conv_id",
        "n_turns",
        "is_whole",
        F.left("whole", F.col("stop").cast("int")).alias("text"),
        "loss_start",
        "loss_end",
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Summarize examples built with ``keep_tails`` for validation against the source conversations.

    Returns:
        ``conv_id``; ``n_turns`` and ``turns_sha256``, which hashes each role and text followed by a
        newline; ``loss_chars`` and ``loss_sha256``, computed over the unescaped loss spans in
        order; ``formatted_chars``, summed over all examples; and ``n_examples``.
    """
    loss_text = F.substr(
        "text",
        F.col("loss_start").cast("int") + 1,
        (F.col("loss_end") - F.col("loss_start")).cast("int"),
    )
    parsed = examples.select(
        "conv_id",
        F.struct("n_turns", template.unescape(loss_text).alias("text")).alias("reply"),
        F.length("text").alias("n_chars"),
        F.when(F.col("is_whole"), template.parse(F.col("text"))).alias("turns"),
    )
    transcript = F.array_join(
        F.transform(
            "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
        ),
        "",
    )
    totals = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(transcript, 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("loss"),
        F.sum("n_chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each turn as ``piece``, and add its turn number and end offset in the conversation."""
    normalized = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    numbered = normalized.withColumns(
        {
            "n_turns": F.row_number().over(turn_window).cast("long"),
            "is_whole": F.lead("role").over(turn_window).isNull(),
        }
    )
    rendered_turn = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
        "body",
        F.lit(template.turn_end),
    )
    escaped = numbered.withColumn("body", template.escape(F.col("text")))
    rendered = escaped.withColumns(
        {"piece": rendered_turn, "body_chars": F.length("body")}
    )
    cumulative_window = Window.partitionBy("conv_id").orderBy("n_turns")
    return rendered.withColumn("stop", F.sum(F.length("piece")).over(cumulative_window))


def _split_long_conversations(
    conversations: DataFrame, chars_per_task: int
) -> DataFrame:
    """Chunk and repartition the targets of long conversations, without shuffling the others."""
    chunk_size = 1 + F.floor(F.lit(chars_per_task) / F.length("whole"))
    sized = conversations.withColumn("share", chunk_size.cast("int"))
    oversized = sized.filter(F.size("targets") > F.col("share")).select(
        "*", F.explode(F.sequence(F.lit(1), F.size("targets"), "share")).alias("first")
    )
    chunks = oversized.withColumn("targets", F.slice("targets", "first", "share"))
    # Without an explicit partition count, AQE would coalesce these small partitions again.
    chunks = chunks.repartition(
        get_shuffle_partitions(chunks.sparkSession), "conv_id", "first"
    )
    return sized.filter(F.size("targets") <= F.col("share")).unionByName(
        chunks.drop("first")
    )
