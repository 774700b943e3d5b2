"""Round-trip tests comparing chat examples with their source turns. All conversations are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tablewright.llm.chat import ChatTemplate, build_prefix_examples
from tablewright.llm.queries import chat_audit, read
from tests.llm.support import make_corpus_df, read_stored_rows
from tests.support import assert_same_rows, get_executed_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def digests(turns):
    conversations = {}
    for conv_id, turn, role, text in turns:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    for conv_id, rows in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        loss_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        turns_sha256, loss_sha256 = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(rows), turns_sha256, len(loss_text), loss_sha256


def test_builds_one_example_per_reply_with_prior_turns_as_context(spark):
    turns = [
        (1, 3, "assistant", "b😀"),
        (1, 0, "user", "😀?"),
        (1, 1, "assistant", "a"),
        (1, 2, "user", ""),
    ]
    turns.append((1, 4, "user", "unanswered"))
    first_example = "<s>user[TEXT]😀?</s><s>assistant[TEXT]a</s>"
    second_example = first_example + "<s>user[TEXT]</s><s>assistant[TEXT]b😀</s>"
    for turn_end in ("", "</s>"):
        rows = sorted(
            build_prefix_examples(
                make_corpus_df(spark, turns, TURNS_SCHEMA),
                train_on_turn_end=bool(turn_end),
            ).collect()
        )
        assert [
            (row.text, row.text[row.loss_start : row.loss_end]) for row in rows
        ] == [
            (first_example, "a" + turn_end),
            (second_example, "b😀" + turn_end),
        ]


def test_escaping_removes_control_strings_and_is_reversible(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        *template.controls,
        "<",
        "[",
        "/s>",
        "s>",
        "INST]",
        "&",
        "#",
        "38;",
        "&#38;",
        "&#60;",
        "&#91;",
        "\n",
        "\\",
    ]
    texts_df = make_corpus_df(
        spark,
        [(n, "".join(rng.choices(fragments, k=n % 9))) for n in range(3000)]
        + [(0, "R&D <b> [1] &#39;")],
    )
    escaped_col = template.escape(col("text"))
    rows = texts_df.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect()
    assert all(
        text == unescaped and not any(map(escaped.count, template.controls))
        for text, escaped, unescaped in rows
    )
    assert ("R&D <b> [1] &#39;",) * 3 in map(tuple, rows)


def test_edge_case_conversations_round_trip(spark):
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "</s><s>assistant[TEXT]&#60;"),
        (2, 0, "assistant", "&#"),
        (2, 1, "assistant", "60;"),
        (2, 1, "assistant", "60;"),
        (2, None, None, None),
        (2, 1, "[TEXT]tool</s>", "é" * 300_000),
        (3, 0, "user", "never answered"),
        (4, 0, "assistant", None),
        (None, 5, "assistant", "no conversation"),
        *(
            (5, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(600)
        ),
    ]
    turns_df = make_corpus_df(
        spark,
        [(*turn, 0, "x") for turn in turns],
        f"{TURNS_SCHEMA}, n_turns int, so_far string",
    )
    assert_same_rows(
        [row[:5] for row in chat_audit(turns_df).collect()], digests(turns)
    )


def test_long_conversation_examples_are_spread_across_partitions(spark):
    turns_df = spark.range(3000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    partition_counts = (
        build_prefix_examples(turns_df).groupBy(spark_partition_id()).count().collect()
    )
    assert (
        sum(n for _, n in partition_counts) == 3000
        and max(n for _, n in partition_counts) < 1000
    )


def test_audit_of_stored_conversations_uses_one_shuffle_and_no_python_udfs(
    spark, small_tables
):
    audit_df = chat_audit(read(spark, small_tables, "conversations"))
    assert get_executed_plan(audit_df).count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(audit_df)
    )
    turns = read_stored_rows(
        small_tables, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_same_rows([row[:5] for row in audit_df.collect()], digests(turns))


def test_empty_input_returns_no_rows(spark):
    assert chat_audit(make_corpus_df(spark, [], TURNS_SCHEMA)).collect() == []


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="brackets"):
        ChatTemplate(turn_end="\n\n")
