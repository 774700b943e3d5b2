"""Column expressions and filters shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    struct,
    translate,
    xxhash64,
)

from tablewright.functions.names import column
from tablewright.operators.joins import lookup_join


def text_bytes(text: Column) -> Column:
    """Encode ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("binary"), lit(b""))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def hash_shard_id(n_shards: int, *cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic shard id below ``n_shards``, so task retries partition rows identically."""
    return pmod(xxhash64(*cols), lit(max(n_shards, 1))).cast("int")


def document_key() -> Column:
    """Build a join key that identifies a document even when its id is null or shared by different texts."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def filter_documents_by_key(
    documents: DataFrame, keys: DataFrame, how: str
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) documents whose key is in the ``key`` column of ``keys``."""
    keyed_docs = documents.select(
        document_key().alias("key"),
        struct(*map(column, documents.columns)).alias("row"),
    )
    return lookup_join(keyed_docs, keys.select("key"), "key", how).select("row.*")


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one of the (start, end) ``spans``, which must be sorted."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        added_length = max_end - greatest(acc.reach, span.start)
        return struct((acc.total + added_length).alias("total"), max_end.alias("reach"))

    zero = lit(0).cast("bigint")
    return aggregate(
        spans,
        struct(zero.alias("total"), zero.alias("reach")),
        add_span,
        lambda acc: acc.total,
    )
