"""Convert conversations into training examples, one per reply, with all preceding turns as context.

Implemented entirely with built-in Spark functions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lead,
    left,
    length,
    lit,
    max_by,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from tablewright.session import get_parallelism

_LONG_CONVERSATION_THRESHOLD = 512
_EXAMPLES_PER_TASK = 128

_SPECIAL_TOKEN_PATTERN = re.compile(r"<[^<>\[\]&]+>|\[[^<>\[\]&]+\]")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    The three delimiters and the ``reserved`` strings are special tokens: names in angle or square brackets. When one
    appears in a role or text, its opening bracket is escaped as a character reference, so content cannot end its turn
    or inject another. Other text is unchanged, except that anything resembling such an escape has its ``&`` escaped.
    """

    turn_start: str = "<s>"
    text_start: str = "[TEXT]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        if len(set(self.controls)) < len(self.controls) or not all(
            map(_SPECIAL_TOKEN_PATTERN.fullmatch, self.controls)
        ):
            raise ValueError(
                "Control strings must differ, and each must be a name in angle or square brackets."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The special tokens that must be escaped inside a turn."""
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape special tokens in ``text``. :meth:`unescape` restores the original exactly."""
        text = regexp_replace(text, "&(?=#(38|60|91);)", _to_char_reference("&"))
        for token in self.controls:
            text = replace(
                text, lit(token), lit(_to_char_reference(token[0]) + token[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        for character in "<[&":
            text = replace(text, lit(_to_char_reference(character)), lit(character))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of unescaped (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            role = substr(
                split_part(turn, lit(self.text_start), lit(1)),
                lit(len(self.turn_start) + 1),
            )
            text = split_part(turn, lit(self.text_start), lit(2))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.filter(
            split(formatted, re.escape(self.turn_end)), lambda turn: turn != ""
        )
        return transform(turns, parse_turn)


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    train_on_turn_end: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``n_turns``, ``text`` (the first ``n_turns`` formatted turns, ending with the reply) and the
    loss mask as 0-based code point offsets ``loss_start`` and ``loss_end``. The mask covers only the reply's text,
    plus the end-of-turn token if ``train_on_turn_end`` is set. With ``keep_unanswered``, a conversation ending with
    another role produces an extra example with the full text and an empty mask, so that no turn is dropped.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces empty output.

    Turns are shuffled once. Each task holds one conversation at a time, which is no larger than the example containing
    all of it. Output size is quadratic in the number of turns, so very long conversations are spread across tasks.
    """
    conversations = _format_conversations(
        turns, template, target_role, train_on_turn_end, keep_unanswered
    )
    if (
        not turns.groupBy("conv_id")
        .count()
        .filter(col("count") > _LONG_CONVERSATION_THRESHOLD)
        .isEmpty()
    ):
        is_long = size("examples") > _EXAMPLES_PER_TASK
        chunk_starts = sequence(lit(1), size("examples"), lit(_EXAMPLES_PER_TASK))
        chunks_df = conversations.filter(is_long).withColumn(
            "first", explode(chunk_starts)
        )
        chunks_df = chunks_df.withColumn(
            "examples", F.slice("examples", "first", _EXAMPLES_PER_TASK)
        )
        repartitioned_df = chunks_df.repartition(
            get_parallelism(turns.sparkSession), "conv_id", "first"
        ).drop("first")
        conversations = conversations.filter(~is_long).union(repartitioned_df)
    examples = conversations.select("conv_id", "text", inline("examples"))
    return examples.select(
        "conv_id",
        "n_turns",
        left("text", "end").alias("text"),
        "loss_start",
        "loss_end",
    )


def parse_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from its examples for validation against the source data.

    Returns ``conv_id``, ``turns`` (parsed from the longest example), ``trained_text`` (all text covered by the loss
    masks, unescaped and in order) and ``formatted_chars`` (the total length of its examples in code points).
    """
    target_text = substr(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    conversations = examples.groupBy("conv_id").agg(
        max_by("text", "n_turns").alias("longest"),
        sort_array(
            collect_list(
                struct("n_turns", template.unescape(target_text).alias("text"))
            )
        ).alias("targets"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        template.parse(col("longest")).alias("turns"),
        array_join("targets.text", "").alias("trained_text"),
        "formatted_chars",
    )


def _format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    target_role: str,
    train_on_turn_end: bool,
    keep_unanswered: bool,
) -> DataFrame:
    """Format each conversation as one ``text`` with an ``examples`` array of turn count, end offset and loss mask."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    df = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        col("turn").asc_nulls_last(), "role", "text"
    )
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.text_start)
    )
    df = df.repartition("conv_id").withColumn("body", template.escape(col("text")))
    df = df.withColumn(
        "formatted", concat(header, "body", lit(template.turn_end))
    ).withColumns(
        {
            "n_turns": row_number().over(turn_window),
            "end": F.sum(length("formatted")).over(
                turn_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "is_last": lead("role").over(turn_window).isNull(),
        }
    )
    is_reply = col("role") == target_role
    end = col("end")
    body_end = end - len(template.turn_end)
    example = struct(
        "n_turns",
        "end",
        when(is_reply, body_end - length("body")).otherwise(end).alias("loss_start"),
        when(is_reply & (not train_on_turn_end), body_end)
        .otherwise(end)
        .alias("loss_end"),
    )
    should_emit = is_reply | (col("is_last") & keep_unanswered)
    return df.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "formatted"))).formatted, ""
        ).alias("text"),
        sort_array(collect_list(when(should_emit, example))).alias("examples"),
    )


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"
