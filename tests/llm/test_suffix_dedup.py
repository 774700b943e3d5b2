"""Test suffix array construction and substring deduplication against brute force."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablewright.llm.difference_cover import first_occurrences, suffix_array
from tablewright.llm.queries import repeated_substring_report
from tablewright.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.support import (
    comes_before,
    make_corpus_df,
    maximal_runs,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, get_executed_plan


def brute_force_deduplicate(documents, width):
    """Yield (doc_id, retained bytes, removed spans) for each document."""
    texts = [
        (doc_id, None if text is None else text.encode()) for doc_id, text in documents
    ]
    first_doc_ids = {}
    for doc_id, text in texts:
        for start in range(len(text or b"") - width + 1):
            if comes_before(
                doc_id, first_doc_ids.setdefault(text[start : start + width], doc_id)
            ):
                first_doc_ids[text[start : start + width]] = doc_id
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text or b""), bool)
        for start in range(len(duplicate_mask) - width + 1):
            if comes_before(first_doc_ids[text[start : start + width]], doc_id):
                duplicate_mask[start : start + width] = True
        yield doc_id, text and np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes(), maximal_runs(duplicate_mask.tolist())


def make_binary_corpus_df(spark, documents):
    return make_corpus_df(spark, documents).withColumn(
        "text", col("text").cast("binary")
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=120),
    st.integers(1, 130),
    st.sampled_from([1, 10**7]),
)
def test_suffixes_are_sorted_to_the_given_depth(symbols, depth, scale):
    order = suffix_array(np.array(symbols, np.int64) * scale, depth).tolist()
    assert sorted(order) == list(range(len(symbols)))
    prefixes = [symbols[start : start + depth] for start in order]
    assert prefixes == sorted(prefixes)


def test_matches_do_not_cross_string_boundaries():
    symbols = np.frombuffer(b"abcdefgh" b"abcd" b"efghabcdefgh", np.uint8)
    first_offsets = first_occurrences(symbols, np.array([0, 8, 12, 24]), 8)
    assert {
        offset: first_offset
        for offset, first_offset in enumerate(first_offsets)
        if first_offset != offset
    } == {16: 0}


@pytest.mark.parametrize("block_bytes", [1 << 22, 20_000])
def test_edge_case_documents_match_brute_force(spark, block_bytes):
    result_df = remove_repeated_substrings(
        make_binary_corpus_df(spark, make_edge_case_documents()),
        block_bytes=block_bytes,
    )
    assert_same_rows(
        result_df.collect(), brute_force_deduplicate(make_edge_case_documents(), 50)
    )


@pytest.mark.parametrize("width", [8, 15])
def test_two_letter_alphabet_matches_brute_force(spark, width):
    rng = random.Random(width)
    documents = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 90))))
        for doc_id in rng.sample(range(999), 300)
    ]
    result_df = remove_repeated_substrings(
        make_binary_corpus_df(spark, documents), width, block_bytes=4000
    )
    assert_same_rows(result_df.collect(), brute_force_deduplicate(documents, width))


def test_deduplicates_passages_with_varying_document_frequency(spark):
    passages = {interval: generate_text(interval, 14) for interval in (1, 30, 400)}
    documents = [
        (
            n,
            f" {generate_text(-n, 2)} ".join(
                [
                    "",
                    *(text for interval, text in passages.items() if n % interval == 0),
                    "",
                ]
            ),
        )
        for n in range(1, 2000)
    ]
    result_df = remove_repeated_substrings(
        make_binary_corpus_df(spark, documents), block_bytes=100_000
    )
    assert_same_rows(result_df.collect(), brute_force_deduplicate(documents, 50))


def test_string_input_preserves_partially_matched_multibyte_characters(spark):
    shared = "x" + generate_text(1, 20) + "x"
    rows = remove_repeated_substrings(
        make_corpus_df(spark, [(1, f"©{shared}é"), (2, f"é{shared}è")])
    ).collect()
    assert {row.doc_id: row.text for row in rows} == {1: f"©{shared}é", 2: "éè"}


def test_preserves_extra_columns_regardless_of_name(spark):
    schema = "block string, text string, `a.b` int, doc_id int, others string, spans int, removed int"
    rows = [
        ("b", generate_text(1, 20), 1, 2, None, 3, 4),
        (None, generate_text(1, 20), None, 1, "o", 5, 6),
    ]
    result_df = remove_repeated_substrings(
        make_corpus_df(spark, rows, schema), spans_column=None
    )
    assert result_df.dtypes == make_corpus_df(spark, rows, schema).dtypes
    assert_same_rows(result_df.collect(), [("b", "", *rows[0][2:]), rows[1]])


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_substrings(make_corpus_df(spark, [])).collect() == []


def test_report_matches_brute_force_and_scans_input_once(spark, small_tables):
    documents = read_stored_rows(small_tables, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for (_, text), (doc_id, retained, spans) in zip(
            documents, brute_force_deduplicate(documents, 50)
        )
    ]
    report_df = repeated_substring_report(spark, small_tables)
    assert_same_rows(report_df.collect(), expected)
    assert (
        get_executed_plan(report_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )
