"""Tests comparing tokenization with the reference tokenizer and packing with list-based best-fit bin packing."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm.packing import OpenBins, assemble_sequences, pack_pieces
from tablewright.llm.queries import TOKENIZER, packed_documents
from tablewright.llm.tokenizing import tokenize_documents, resolve_tokenizer_path
from tests.llm.support import make_corpus_df, make_edge_case_documents, read_stored_rows
from tests.support import assert_same_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def compute_expected_pieces(documents, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in documents:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(token_ids), max_tokens)):
            piece_tokens = np.array(token_ids[start : start + max_tokens], "<u4")
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_placement_matches_list_based_best_fit(lengths, max_open_bins):
    bins, free_spaces, used_by_bin = OpenBins(20, max_open_bins), [], defaultdict(int)
    for length in lengths:
        best_fit_space = min(
            (space for space in free_spaces if space >= length), default=20
        )
        if best_fit_space < 20 or length < 20 and len(free_spaces) == max_open_bins:
            free_spaces.remove(
                best_fit_space if best_fit_space < 20 else min(free_spaces)
            )
        free_spaces += [best_fit_space - length] * (best_fit_space > length)
        bin_id, offset = bins.place(length)
        assert offset == 20 - best_fit_space == used_by_bin[bin_id]
        used_by_bin[bin_id] += length


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_texts_match_reference_tokenizer(spark, name, by_word):
    # Synthetic text covering whitespace variants, combining marks and special token strings.
    edge_case_text = "ΟΔΟΣ İ é ́x\x1c\x1fy\xa0z \x85 it's 's\x0b\x0c\r <|endoftext|>a <|ENDOFTEXT|> 12,5\x00"
    documents = [
        *make_edge_case_documents(),
        (40, edge_case_text),
        (41, "a.b, ~ c~ it'd.'s é. !. z"),
        (42, ".a.\u0301"),
    ]
    rng = random.Random(0)
    characters = [*map(chr, range(0x530)), *" " * 400, *"aE.," * 100]
    documents.append((43, "".join(rng.choices(characters, k=100_000))))
    pieces_df = tokenize_documents(
        make_corpus_df(spark, documents), resolve_tokenizer_path(name), 1, 500, by_word
    )
    assert_same_rows(pieces_df.collect(), compute_expected_pieces(documents, name, 500))


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_documents(
            make_corpus_df(spark, []),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            1,
            by_word=True,
        )


def test_query_packs_all_pieces_near_optimally(spark, tables):
    rows = packed_documents(spark, tables).collect()
    expected = compute_expected_pieces(
        read_stored_rows(tables, "documents", "doc_id", "text"), TOKENIZER, 4096
    )
    assert_same_rows(
        [row[:5] for row in rows],
        [(*piece, zlib.crc32(ids)) for *piece, ids in expected],
    )
    assert (
        count_gapless_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_sharded_packing_is_independent_of_input_partitioning(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(hash(id), 24) AS length"
    )
    rows = pack_pieces(pieces_df, capacity=32).collect()
    assert len({row.sequence_id >> 32 for row in rows}) > 1
    assert (
        count_gapless_sequences(rows, 32) < 1.01 * sum(row.length for row in rows) / 32
    )
    assert sorted(rows) == sorted(
        pack_pieces(pieces_df.repartition(3), capacity=32).collect()
    )


def test_handles_edge_case_pieces_and_column_name_collisions(spark):
    rows = [(1, 0, 6), (1, 0, 6), (None, None, 4), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    pieces_df = make_corpus_df(
        spark,
        [(*row, "s", 9) for row in rows],
        f"{PIECES_SCHEMA}, shard string, offset int",
    )
    packed = pack_pieces(pieces_df, capacity=10).collect()
    assert_same_rows([row[:4] for row in packed], [(*row, "s") for row in rows])
    assert {row.doc_id for row in packed if row.sequence_id is None} == {2, 3, 4}
    assert (
        count_gapless_sequences(
            [row for row in packed if row.sequence_id is not None], 10
        )
        == 2
    )


def test_assembled_sequences_contain_piece_token_ids(spark):
    documents = [(doc_id, "word " * doc_id) for doc_id in range(40)]
    pieces_df = tokenize_documents(
        make_corpus_df(spark, documents),
        resolve_tokenizer_path(TOKENIZER),
        1,
        16,
        by_word=True,
    )
    actual = [
        (doc_id, piece, bytes(sequence.ids[4 * offset : 4 * (offset + length)]))
        for sequence in assemble_sequences(pack_pieces(pieces_df, 16)).collect()
        for offset, length, doc_id, piece in sequence.pieces
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, piece, ids)
            for doc_id, piece, *_, ids in compute_expected_pieces(
                documents, TOKENIZER, 16
            )
        ],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_documents(
                make_corpus_df(spark, []), resolve_tokenizer_path(TOKENIZER), 1
            )
        ).collect()
        == []
    )
