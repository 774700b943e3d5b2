"""CLI with one subcommand per corpus operator. Each reads Parquet and writes Parquet for a later step or a trainer."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.llm.boilerplate import extract_main_text
from tablewright.llm.chat import build_prefix_examples
from tablewright.llm.chunk_dedup import remove_repeated_chunks
from tablewright.llm.decontamination import Benchmark
from tablewright.llm.memory import configure_arrow_batch_size
from tablewright.llm.neighbours import build_index, search
from tablewright.llm.packing import assemble_sequences, pack_pieces
from tablewright.llm.quality import ACCEPT_THRESHOLD, fit_quality_model
from tablewright.llm.simhash import drop_near_duplicates
from tablewright.llm.suffix_dedup import remove_repeated_substrings
from tablewright.llm.tokenizing import tokenize_documents
from tablewright.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from tablewright.session import build_session


def format_chats(turns: DataFrame, train_on_turn_end: bool = False) -> DataFrame:
    """Build one training example with a loss mask for each assistant turn."""
    return build_prefix_examples(turns, train_on_turn_end=train_on_turn_end)


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from web pages."""
    return extract_main_text(pages)


def filter_urls(pages: DataFrame, allow: str = "", block: str = "") -> DataFrame:
    """The pages whose URL is allowed. Rules are separated by commas and look like example.com/en/."""
    rules = [
        Rule(verdict, host, f"/{path}")
        for verdict, patterns in ((ALLOW, allow), (BLOCK, block))
        for host, _, path in (
            pattern.partition("/") for pattern in patterns.split(",") if pattern
        )
    ]
    return classify_urls(pages, rules).filter(col("verdict") == ALLOW)


def filter_urls_by_table(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep pages with an allowed URL, using a rules table of any size with columns verdict, host and path."""
    return classify_urls(pages, rules).filter(col("verdict") == ALLOW)


def filter_quality(
    documents: DataFrame, labels: DataFrame, accept_from: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Train a quality classifier on the labelled documents and keep all documents that meet the score threshold."""
    return documents.filter(
        fit_quality_model(documents, labels).score(col("text")) >= accept_from
    )


def dedup_near(documents: DataFrame, max_distance: int = 3) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(documents, max_distance)


def dedup_substrings(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings that also occur in an earlier document."""
    return remove_repeated_substrings(documents, min_bytes)


def dedup_chunks(documents: DataFrame, min_run_bytes: int = 50) -> DataFrame:
    """Remove runs of chunks that also occur in an earlier document."""
    return remove_repeated_chunks(documents, min_run_bytes)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, max_share: float = 0.05
) -> DataFrame:
    """Drop documents contaminated with benchmark text."""
    return Benchmark(benchmark).drop_contaminated(documents, max_share)


def find_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, relaxation: float = 1.0
) -> DataFrame:
    """Find the nearest neighbours of each query by cosine similarity."""
    return search(build_index(vectors), queries, k, relaxation)


def pack(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents and pack the token ids into training sequences."""
    return assemble_sequences(
        pack_pieces(
            tokenize_documents(documents, tokenizer, end_id, length, by_word), length
        )
    )


COMMANDS: tuple[Callable[..., DataFrame], ...] = (
    format_chats,
    extract_text,
    filter_urls,
    filter_urls_by_table,
    filter_quality,
    dedup_near,
    dedup_substrings,
    dedup_chunks,
    decontaminate,
    find_neighbours,
    pack,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Input tables are Parquet paths, and the output directory must not already exist."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("run")
    output = options.pop("output")
    spark = build_session()
    configure_arrow_batch_size(spark)
    table_args = [
        name for name in options if command.__annotations__[name] is DataFrame
    ]
    command(
        **options | {name: spark.read.parquet(options[name]) for name in table_args}
    ).write.parquet(output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tablewright.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(run=command)
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        for name, parameter in inspect.signature(command).parameters.items():
            arg_type = parameter.annotation
            flag = f"--{name.replace('_', '-')}"
            if parameter.default is inspect.Parameter.empty:
                subparser.add_argument(
                    name, type=str if arg_type is DataFrame else arg_type
                )
            elif arg_type is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(
                    flag,
                    type=arg_type,
                    default=parameter.default,
                    help="default: %(default)r",
                )
    return parser
