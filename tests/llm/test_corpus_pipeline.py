"""End-to-end pipeline tests on stored documents with injected synthetic cases."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import read_stored_rows


def write_tables(output_dir, source_dir, transform):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            transform(name, pq.read_table(f"{source_dir}/{name}.parquet")),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted(tables):
    """Return synthetic texts by ID. Shuffling words of high-quality documents preserves quality and avoids overlap."""
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_stored_rows(tables, "labels", "doc_id", "quality")
        if quality
    }
    texts = [
        text
        for doc_id, text in read_stored_rows(tables, "documents", "doc_id", "text")
        if doc_id in high_quality_ids
    ]
    rng = random.Random(0)
    shuffled = [
        " ".join(rng.sample(text.split(), len(text.split())))
        for text in texts
        if 1500 < len(text) < 2500
    ]
    benchmark_text = max(
        (text for _, text in read_stored_rows(tables, "benchmark", "item_id", "text")),
        key=len,
    )
    return {
        -9: f"{shuffled[0]} {benchmark_text}",
        -8: shuffled[1],
        -7: shuffled[1],
        -6: shuffled[1].replace(" ", "\n", 3),
        -5: f"{shuffled[2]} {shuffled[1][:600]}",
        -4: " ".join(f"{word}$$$" for word in shuffled[3].split()),
        -3: shuffled[4],
        -2: None,
        None: shuffled[5],
    }


def test_each_stage_takes_effect_and_keeps_clean_documents(
    spark, tables, planted, tmp_path
):
    def inject_test_cases(name, table):
        if name != "documents":
            return table
        rows = [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in [*planted.items(), (-3, planted[-3])]
        ]
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        for colliding_column in ("score", "key", "row", "block", "length"):
            table = table.append_column(
                colliding_column, pa.array(["mine"] * len(table))
            )
        return table

    data_dir = write_tables(tmp_path, tables, inject_test_cases)
    rows_by_stage = []
    documents_df = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, documents_df, data_dir).write.parquet(f"{data_dir}/{name}")
        documents_df = spark.read.parquet(f"{data_dir}/{name}")
        assert documents_df.dtypes == original_df.dtypes or name == STAGES[-1][0]
        rows_by_stage.append(
            sorted(
                documents_df.filter("doc_id < -2 OR doc_id IS NULL").collect(),
                key=lambda row: row.doc_id or 0,
            )
        )

    assert [[row.doc_id for row in rows] for rows in rows_by_stage] == [
        [-9, -8, -7, -6, -5, -3, -3, None],
        [-9, -8, -5, -3, None],
        [-9, -8, -5, -3, None],
        [-8, -5, -3, None],
        [-8, -5, -3, None],
    ]
    texts = {row.doc_id: row.text for row in rows_by_stage[3]}
    assert texts == {
        -8: planted[-8],
        -5: planted[-5][:-600],
        -3: planted[-3],
        None: planted[None],
    }
    assert all(
        row.n_chars == len(row.text) and row.block == "mine" for row in rows_by_stage[3]
    )


def test_empty_tables_produce_no_pieces(spark, small_tables, tmp_path):
    pieces_df = run(
        spark, write_tables(tmp_path, small_tables, lambda _, table: table.slice(0, 0))
    )
    assert pieces_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert pieces_df.collect() == []
