"""Tests for content-defined chunking and deduplication against a byte-by-byte reference implementation."""

from bisect import bisect_left, bisect_right
from itertools import groupby, pairwise

import numpy as np
import pytest
from xxhash import xxh3_64_digest

from tablewright.llm.chunk_dedup import GEAR, Chunking, remove_repeated_chunks
from tablewright.llm.queries import texts_without_repeated_chunks
from tests.llm.support import (
    comes_before,
    make_corpus_df,
    maximal_runs,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows

GEAR_VALUES = GEAR.tolist()


def split_into_chunks(data, config=Chunking()):
    cut_points, rolling_hash, last_candidate = [0], 0, -config.min_bytes
    for offset, byte in enumerate(data):
        rolling_hash = (2 * rolling_hash + GEAR_VALUES[byte]) % 2**16
        if offset >= 15 and rolling_hash < 2 ** (16 - config.mask_bits):
            cut_points += [offset + 1] * (offset - last_candidate >= config.min_bytes)
            last_candidate = offset

    def align_to_utf8(cut_point):
        return next(
            offset
            for offset in range(cut_point, cut_point + 4)
            if offset == len(data) or data[offset] >> 6 != 2
        )

    cut_points.append(len(data))
    boundaries = {
        align_to_utf8(cut_point)
        for start, end in pairwise(cut_points)
        for cut_point in range(start, end, config.max_bytes)
    }
    return list(pairwise(sorted({*boundaries, len(data)}))), list(
        map(align_to_utf8, cut_points)
    )


def extend_run_boundary(data, boundary, step, context):
    """Extend a run from ``boundary`` over bytes matching ``context`` and return its outermost byte offset."""
    offsets = [boundary]
    for byte in context[::step]:
        if not 0 <= offsets[-1] + step < len(data) or data[offsets[-1] + step] != byte:
            break
        offsets.append(offsets[-1] + step)
    next_offset = offsets[-1] + step
    if (
        0 <= next_offset < len(data)
        and not data[next_offset : next_offset + 1].isspace()
    ):
        offsets = [
            offset for offset in offsets if data[offset : offset + 1].isspace()
        ] or offsets
    return next(
        offset
        for offset in reversed(offsets)
        if (data + b" ")[offset + (step > 0)] >> 6 != 2
    )


def brute_force_deduplicate(documents):
    def sort_key(document):
        doc_id, text = document
        return (
            doc_id is None,
            doc_id or 0,
            int.from_bytes(xxh3_64_digest((text or "").encode()), signed=True),
        )

    first_doc_by_chunk = {}
    left_context = {}
    right_context = {}
    for doc_id, text in sorted(documents, key=sort_key):
        data = (text or "").encode()
        chunks, cut_points = split_into_chunks(data)
        for start, end in chunks:
            prev_cut = cut_points[max(bisect_left(cut_points, start) - 1, 0)]
            next_cut = cut_points[
                min(bisect_right(cut_points, end), len(cut_points) - 1)
            ]
            first_doc_by_chunk.setdefault(data[start:end], doc_id)
            left_context.setdefault(
                data[start:end], data[max(prev_cut - 50, 0) : start]
            )
            right_context.setdefault(data[start:end], data[end : next_cut + 50])
    for doc_id, text in documents:
        doc_bytes = (text or "").encode()
        duplicate_mask, removal_mask = np.zeros((2, len(doc_bytes)), bool)
        for first_doc_id, run in groupby(
            split_into_chunks(doc_bytes)[0],
            lambda chunk: first_doc_by_chunk[doc_bytes[slice(*chunk)]],
        ):
            if comes_before(first_doc_id, doc_id):
                run = list(run)
                start = extend_run_boundary(
                    doc_bytes, run[0][0], -1, left_context[doc_bytes[slice(*run[0])]]
                )
                end = (
                    extend_run_boundary(
                        doc_bytes,
                        run[-1][1] - 1,
                        1,
                        right_context[doc_bytes[slice(*run[-1])]],
                    )
                    + 1
                )
                duplicate_mask[start:end] = True
                removal_mask[start:end] |= end - start >= 50
        for start, end in maximal_runs(duplicate_mask):
            removal_mask[start:end] |= end - start >= min(100, len(doc_bytes))
        spans = maximal_runs(removal_mask)
        for start, end in reversed(spans):
            doc_bytes = doc_bytes[:start] + doc_bytes[end:]
        yield doc_id, text and doc_bytes.decode(), spans


@pytest.mark.parametrize("block_bytes", [1 << 22, 20_000])
def test_edge_case_documents_match_brute_force(spark, block_bytes):
    documents = [*make_edge_case_documents(), (20, "語" * 900), (21, "語" * 2000)]
    result_df = remove_repeated_chunks(
        make_corpus_df(spark, documents), block_bytes=block_bytes
    )
    assert_same_rows(result_df.collect(), brute_force_deduplicate(documents))


def test_removes_shifted_duplicates_and_preserves_unique_text(spark):
    originals = [
        (
            n,
            f"{generate_text(n, 7)} {generate_text(f'shared {n}', 51)} {generate_text(-n, 9)}",
        )
        for n in range(1, 201)
    ]
    copies = [
        (
            1000 + n,
            f"{generate_text(f'own {n}', n % 23)} {generate_text(f'shared {n}', 51)}",
        )
        for n in range(1, 201)
    ]
    deduplicated = dict(
        remove_repeated_chunks(
            make_corpus_df(spark, originals + copies), spans_column=None
        ).collect()
    )
    assert all(deduplicated[doc_id] == text for doc_id, text in originals)
    assert all(
        deduplicated[1000 + n].startswith(generate_text(f"own {n}", n % 23))
        for n in range(1, 201)
    )
    removed_fractions = [
        (len(text) - len(deduplicated[doc_id]))
        / len(generate_text(f"shared {doc_id - 1000}", 51))
        for doc_id, text in copies
    ]
    assert min(removed_fractions) > 0.3 and np.mean(removed_fractions) > 0.8


@pytest.mark.parametrize("block_bytes", [1 << 22, 1_000])
def test_removes_exact_duplicates_regardless_of_length(spark, block_bytes):
    texts = ["x", "語", *(generate_text(f"short {n}", n) for n in range(1, 16))]
    documents_df = make_corpus_df(spark, list(enumerate(texts * 2)))
    deduplicated = dict(
        remove_repeated_chunks(
            documents_df, spans_column=None, block_bytes=block_bytes
        ).collect()
    )
    assert deduplicated == dict(enumerate(texts + [""] * len(texts)))


@pytest.mark.parametrize(("n_words", "share"), [(51, 1), (30, 0.98), (20, 0.9)])
def test_fully_removes_shifted_passages_at_scale(spark, n_words, share):
    # Some shorter passages contain no complete chunk, so they cannot be detected.
    def make_unique_context(n):
        return [
            generate_text(f"before {n}", 1 + n % 23),
            generate_text(f"after {n}", 1 + n % 7),
        ]

    documents = [
        (
            n,
            f" {generate_text(f'shared {n % 3000}', n_words)} ".join(
                make_unique_context(n)
            ),
        )
        for n in range(6000)
    ]
    deduplicated = dict(
        remove_repeated_chunks(
            make_corpus_df(spark, documents), spans_column=None, block_bytes=500_000
        ).collect()
    )
    assert all(deduplicated[n] == text for n, text in documents[:3000])
    fully_removed = [
        len(text) - len(deduplicated[n])
        >= len(generate_text(f"shared {n % 3000}", n_words))
        for n, text in documents[3000:]
    ]
    assert np.mean(fully_removed) >= share


def test_minimum_length_applies_to_extended_match(spark):
    passage = generate_text("passage", 60)
    documents_df = make_corpus_df(
        spark,
        [
            (1, f"{generate_text(1, 9)}! {passage} !{generate_text(2, 9)}"),
            (2, f"one two? {passage} ?three"),
        ],
    )
    for extra_bytes, n_spans in (2, 1), (3, 0):
        result = (
            remove_repeated_chunks(documents_df, len(passage.encode()) + extra_bytes)
            .filter("doc_id = 2")
            .first()
        )
        assert (len(result.removed), result.text == "one two??three") == (
            n_spans,
            bool(n_spans),
        )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    schema = "digest int, doc_id bigint, owner string, text string, block int"
    rows = [(1, 2, "o", "short", None)]
    assert_same_rows(
        remove_repeated_chunks(
            make_corpus_df(spark, rows, schema), spans_column=None
        ).collect(),
        rows,
    )
    assert remove_repeated_chunks(make_corpus_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_tables):
    documents = read_stored_rows(small_tables, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            deduplicated_text,
        )
        for (_, text), (doc_id, deduplicated_text, spans) in zip(
            documents, brute_force_deduplicate(documents)
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(
        texts_without_repeated_chunks(spark, small_tables).collect(), expected
    )
