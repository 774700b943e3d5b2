"""Smoke tests for the corpus operator CLI commands."""

import pytest

from tablewright.llm.cli import COMMANDS, main
from tablewright.llm.queries import TOKENIZER, URL_RULES
from tablewright.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import URL_RULES_SCHEMA, make_corpus_df

CLI_CASES = {
    "format-chats": ("{}/conversations.parquet --train-on-turn-end", "loss_end"),
    "extract-text": ("{}/pages.parquet", "text"),
    "filter-urls": ("{}/pages.parquet --allow com,org --block net/en/", "html"),
    "filter-urls-by-table": ("{}/pages.parquet {rules}", "rule"),
    "filter-quality": ("{0}/documents.parquet {0}/labels.parquet", "lang"),
    "dedup-near": ("{}/documents.parquet --max-distance 1", "lang"),
    "dedup-substrings": ("{}/documents.parquet", "removed"),
    "dedup-chunks": ("{}/documents.parquet", "removed"),
    "decontaminate": ("{0}/documents.parquet {0}/benchmark.parquet", "lang"),
    "find-neighbours": ("{0}/embeddings.parquet {0}/embeddings.parquet --k 1", "score"),
    "pack": ("{}/documents.parquet {} 1 --by-word", "ids"),
}


@pytest.fixture(scope="module")
def rules(spark, tmp_path_factory):
    rules_path = f"{tmp_path_factory.mktemp('urls')}/rules"
    make_corpus_df(spark, URL_RULES, URL_RULES_SCHEMA).write.parquet(rules_path)
    return rules_path


@pytest.mark.parametrize(
    "name", [command.__name__.replace("_", "-") for command in COMMANDS]
)
def test_command_writes_output_table(spark, small_tables, rules, tmp_path, name):
    arguments, column = CLI_CASES[name]
    arguments = arguments.format(
        small_tables, resolve_tokenizer_path(TOKENIZER), rules=rules
    )
    main([name, *arguments.split(), "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").dropna(subset=column).count() > 0
