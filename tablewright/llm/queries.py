"""Queries that run each operator with its production settings on a full table from a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tablewright.llm.boilerplate import extract_main_text
from tablewright.llm.chat import build_prefix_examples, parse_examples
from tablewright.llm.chunk_dedup import remove_repeated_chunks
from tablewright.llm.corpus import covered_length, text_bytes
from tablewright.llm.decontamination import Benchmark
from tablewright.llm.memory import configure_arrow_batch_size
from tablewright.llm.neighbours import build_index, search
from tablewright.llm.packing import pack_pieces
from tablewright.llm.quality import ACCEPT_THRESHOLD, QualityModel, fit_quality_model
from tablewright.llm.simhash import cluster_near_duplicates
from tablewright.llm.suffix_dedup import remove_repeated_substrings
from tablewright.llm.tokenizing import tokenize_documents, resolve_tokenizer_path
from tablewright.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from tablewright.sources.tables import table_path

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

QUERY_EVERY, N_NEIGHBOURS, RELAXATION = 50, 5, 2.0
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``folder`` after configuring the session's Arrow batch size for text data."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(folder, table_name))


def chat_audit(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and report checksums of each one's turns and trained text."""
    conversations = parse_examples(build_prefix_examples(turns, keep_unanswered=True))
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained_text").cast("bigint").alias("loss_chars"),
        sha2("trained_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing its host's boilerplate."""
    articles = extract_main_text(read(spark, folder, "pages"))
    n_chars = length("text").cast("bigint")
    return articles.select(
        "page_id", "url", "text", n_chars.alias("n_chars"), "n_repeated_blocks"
    )


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(read(spark, folder, "documents"))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split reserved for testing."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_model(documents: DataFrame, folder: str) -> QualityModel:
    """Fit the quality classifier on ``documents`` and the labels in ``folder``, excluding the holdout split."""
    return fit_quality_model(
        documents, read(documents.sparkSession, folder, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the acceptance threshold."""
    documents = read(spark, folder, "documents")
    score = quality_model(documents, folder).score(col("text"))
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to models trained on the rules' verdicts."""
    classified = classify_urls(
        read(spark, folder, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "p_allow"
    )


def repeated_substring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report what remains of each document after removing 50-byte substrings that occur in an earlier document."""
    documents = read(spark, folder, "documents").select(
        "doc_id", text_bytes(col("text")).alias("text")
    )
    return _build_removal_report(
        remove_repeated_substrings(documents), sha2("text", 256).alias("kept_sha256")
    )


def texts_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document after removing runs of content-defined chunks that occur in an earlier document."""
    return _build_removal_report(
        remove_repeated_chunks(
            read(spark, folder, "documents").select("doc_id", "text")
        ),
        "text",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours for each vector whose id is divisible by 50."""
    vectors = read(spark, folder, "embeddings")
    return search(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_EVERY == 0),
        N_NEIGHBOURS,
        RELAXATION,
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items they match."""
    overlap = Benchmark(read(spark, folder, "benchmark")).overlap(
        read(spark, folder, "documents")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each piece of ``documents`` a position in a 4096-token sequence, replacing token ids with a checksum."""
    pieces = tokenize_documents(
        documents,
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
        SEQUENCE_TOKENS,
        by_word=True,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences using best-fit bin packing."""
    return packing_plan(read(spark, folder, "documents"))


def _build_removal_report(
    deduplicated: DataFrame, extra_col: Column | str
) -> DataFrame:
    return deduplicated.withColumn("n_removed", covered_length(col("removed"))).select(
        "doc_id",
        (octet_length(text_bytes(col("text"))) + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        extra_col,
    )
