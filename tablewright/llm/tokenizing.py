"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from tablewright.llm.arrays import binary_array, split_spans
from tablewright.llm.encoders import TextEncoder, WordEncoder
from tablewright.llm.memory import split_batches, with_memory_release

_BATCH_BYTES = 4 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_tokens: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_token_id`` and split the ids into chunks of at most ``max_tokens``.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (binary, little-endian uint32). A null or empty text yields only ``eos_token_id``. Every row is a
    document, even if its id is null or duplicated. Other columns are ignored; an empty corpus returns no rows.

    ``by_word`` encodes each distinct word only once per task, which is several times faster. It gives identical ids
    for tokenizers that drop whitespace and split letters from punctuation; other tokenizers raise ``ValueError``.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive.")
    tokenizer_config = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and not WordEncoder(tokenizer_config).is_faithful():
        raise ValueError(
            f"{tokenizer_path} does not cut at white space and punctuation, so it cannot encode by word."
        )
    broadcast_config = documents.sparkSession.sparkContext.broadcast(tokenizer_config)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(
            batches, "text", _BATCH_BYTES if by_word else _BATCH_BYTES // 8
        ):
            encoder = encoder or (WordEncoder if by_word else TextEncoder)(
                broadcast_config.value
            )
            token_ids, offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
            yield _pieces(batch["doc_id"], token_ids, offsets, max_tokens)

    text = coalesce(make_valid_utf8(col("text").cast("string")), lit(""))
    texts = documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")
    )
    return texts.mapInArrow(
        with_memory_release(tokenize_batches),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    starts, ends, row_indices = split_spans(offsets[:-1], offsets[1:], max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": ((starts - offsets[row_indices]) // max_tokens).astype(np.int32),
            "start": starts - offsets[row_indices],
            "length": ends - starts,
            "ids": binary_array(token_ids, ends - starts),
        }
    )
