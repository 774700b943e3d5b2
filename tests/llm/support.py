"""Synthetic corpora and helpers for the corpus operator tests."""

import random

import pyarrow.parquet as pq

from tablewright.sources.tables import create_local_dataframe

CORPUS_SCHEMA = "doc_id bigint, text string"
URL_RULES_SCHEMA = "verdict string, host string, path string"


def generate_text(seed, n_words):
    """Generate a string of ``n_words`` random words, determined by ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def make_corpus_df(spark, rows, schema=CORPUS_SCHEMA):
    return create_local_dataframe(spark, rows, schema)


def read_stored_rows(base_dir, table, *columns):
    rows = pq.read_table(
        f"{base_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row[name] for name in columns) for row in rows]


def make_edge_case_documents():
    """Build synthetic documents: null, empty, long and periodic texts, shared passages, and duplicate rows and IDs."""
    passage = generate_text("passage", 70)
    long_text = generate_text("long", 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, f"{generate_text(4, 30)} {passage} {generate_text(5, 9)}"),
        (-7, f"{passage[:300]}é{generate_text(7, 40)}"),
        (8, f"{generate_text(8, 5)} {passage[:300]}è, and again {passage}"),
        (9, generate_text(9, 50)),
        (9, generate_text(9, 50)),
        (9, generate_text(10, 50)),
        (None, f"{generate_text(9, 50)} {generate_text(11, 20)}"),
        (None, None),
        (12, long_text),
        (13, f"{long_text[:70_000]} 😀 {long_text[70_000:]}"),
        (14, "a" * 20_000),
        (15, "b" + "a" * 30_000 + "ab" * 100),
        (16, "ab" * 25),
        (17, "ab" * 24 + "a"),
    ]


def comes_before(doc_id, other_id):
    """Return whether ``doc_id`` sorts before ``other_id`` in ascending order with nulls last."""
    return doc_id is not None and (other_id is None or doc_id < other_id)


def maximal_runs(flags):
    boundaries = [
        i
        for i, (prev, curr) in enumerate(zip([False, *flags], [*flags, False]))
        if prev != curr
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
