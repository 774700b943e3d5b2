"""Five-stage pipeline from raw documents to packed training sequences. Part of ``tablewright.llm``.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages but the last
preserve their input columns, regardless of name. Empty input produces empty output. For null and duplicate
handling, see the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tablewright.llm.decontamination import Benchmark
from tablewright.llm.quality import ACCEPT_THRESHOLD
from tablewright.llm.queries import packing_plan, quality_model, read
from tablewright.llm.simhash import drop_near_duplicates
from tablewright.llm.suffix_dedup import remove_repeated_substrings
from tablewright.sources.tables import read_table
from tablewright.workspace import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled ones. Null text is treated as empty."""
    return docs.filter(
        quality_model(docs, sf_dir).score(col("text")) >= ACCEPT_THRESHOLD
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, max_distance=3, shingle_words=3)


def cut_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that also occur in an earlier document, then drop documents with no text left."""
    deduped_df = remove_repeated_substrings(
        docs, min_bytes=50, spans_column=None
    ).filter(col("text") != "")
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark."""
    return Benchmark(read(spark, sf_dir, "benchmark")).drop_contaminated(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 4096-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_substrings),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materialising each stage in the shared scratch directory."""
    docs = read(spark, sf_dir, "documents")
    scratch_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = read_table(spark, f"{scratch_dir}/{name}", stage_df.schema)
    return docs
