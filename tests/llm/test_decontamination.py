"""Tests for benchmark overlap detection against a brute-force sliding-window search."""

import hashlib
import math
import re

import pytest

from tablewright.llm.decontamination import Benchmark
from tablewright.llm.queries import contamination_report
from tablewright.llm.sql import CONTAMINATION_REPORT_SQL
from tests.llm.support import (
    make_corpus_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_matches_sql, assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_decontaminate(documents, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + 13], set()).add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in documents:
        words = tokenize_words(text)
        windows = (
            (start, start + n)
            for n in ngram_lengths
            for start in range(len(words) - n + 1)
        )
        spans = sorted(
            (start, end)
            for start, end in windows
            if words[start:end] in item_ids_by_ngram
        )
        n_matched = len({position for span in spans for position in range(*span)})
        item_ids = sorted(
            {
                item_id
                for start, end in spans
                for item_id in item_ids_by_ngram[words[start:end]]
            }
            - {None}
        )
        yield doc_id, len(
            words
        ), n_matched, item_ids, spans, n_matched > 0 and 20 * n_matched >= len(words)


def test_report_matches_brute_force_and_sql(spark, tables):
    items = read_stored_rows(tables, "benchmark", "item_id", "text")
    reference_rows = brute_force_decontaminate(
        read_stored_rows(tables, "documents", "doc_id", "text"), items
    )
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_matched, ids, _, is_contaminated in reference_rows
    ]
    assert any(row[-1] for row in expected)
    report_df = contamination_report(spark, tables)
    assert_same_rows(report_df.collect(), expected)
    assert_matches_sql(report_df, CONTAMINATION_REPORT_SQL, tables)


@pytest.mark.parametrize("joins", ["spark", "no_broadcast"])
def test_edge_case_items_and_documents_match_brute_force(spark, request, joins):
    request.getfixturevalue(joins)
    question = generate_text("question", 30)
    long_word = "pneumonoultra{}volcanoconiosis"
    items = [
        (1, question),
        (1, question),
        (10, question.upper()),
        (2, None),
        (3, "?!"),
        (4, "Yes"),
        (5, "red, green"),
    ]
    items += [
        (None, generate_text("nameless", 13)),
        (6, "la " * 20),
        (7, generate_text("passage", 5)),
        (8, long_word.format("x")),
    ]
    documents = [
        *make_edge_case_documents(),
        (20, question.replace(" ", ";\n")),
        (21, f"{generate_text(21, 247)} {generate_text('question', 13)}"),
        (22, f"{generate_text('question', 13)} {generate_text(22, 248)}"),
        (23, generate_text("question", 12)),
        (24, f"yes_YES red green {generate_text('nameless', 13)} yess"),
        (24, "la " * 40),
        (None, "red-green"),
        (25, long_word.format("y")),
    ]
    overlap_df = Benchmark(make_corpus_df(spark, items, ITEMS_SCHEMA)).overlap(
        make_corpus_df(spark, documents)
    )
    assert_same_rows(overlap_df.collect(), brute_force_decontaminate(documents, items))


def test_handles_shared_instruction_repeated_in_long_document(spark):
    # Checking each item separately would require verifying 40 million windows.
    instruction = generate_text("instruction", 20)
    items = [(n, f"{instruction} {generate_text(n, 2)}") for n in range(1000)]
    documents = [
        (1, f"{instruction} " * 5000),
        (2, items[7][1]),
        (3, generate_text("clean", 40)),
    ]
    overlap_df = Benchmark(make_corpus_df(spark, items, ITEMS_SCHEMA)).overlap(
        make_corpus_df(spark, documents)
    )
    assert_same_rows(overlap_df.collect(), brute_force_decontaminate(documents, items))


def test_lower_containment_threshold_matches_windows_with_substituted_words(spark):
    words = generate_text("item", 13).split()
    edit_positions = [
        (first, second) for first in range(13) for second in range(first, 13)
    ]
    documents = enumerate(
        " ".join("0" if i in pair else word for i, word in enumerate(words))
        for pair in edit_positions
    )
    shared_trigram_counts = [
        sum(all(not start <= i < start + 3 for i in pair) for start in range(11))
        for pair in edit_positions
    ]
    benchmark = Benchmark(
        make_corpus_df(spark, [(1, " ".join(words))], ITEMS_SCHEMA), min_containment=0.7
    )
    actual = (
        benchmark.overlap(make_corpus_df(spark, documents))
        .select("doc_id", "contaminated")
        .collect()
    )
    assert_same_rows(
        actual,
        [
            (doc_id, n_shared >= math.ceil(0.7 * 11))
            for doc_id, n_shared in enumerate(shared_trigram_counts)
        ],
    )


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    schema = "key int, doc_id bigint, text string, words int"
    rows = [
        (1, 1, generate_text(1, 20), 0),
        (2, 1, generate_text(2, 20), 0),
        (3, None, generate_text(1, 13), 0),
        (4, None, None, 0),
    ] * 2
    clean_df = Benchmark(
        make_corpus_df(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA)
    ).drop_contaminated(make_corpus_df(spark, rows, schema))
    assert_same_rows(clean_df.collect(), [rows[1], rows[3]] * 2)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    overlap_df = Benchmark(make_corpus_df(spark, [], ITEMS_SCHEMA)).overlap(
        make_corpus_df(spark, [(1, "two words")])
    )
    assert_same_rows(overlap_df.collect(), [(1, 2, 0, [], [], False)])
    assert (
        Benchmark(make_corpus_df(spark, [(1, "a word")], ITEMS_SCHEMA))
        .overlap(make_corpus_df(spark, []))
        .collect()
        == []
    )
