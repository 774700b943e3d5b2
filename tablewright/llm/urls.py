"""URL filtering with allow/block rules and a fallback to character models trained on the rule-labelled URLs.

Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    expr,
    left,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from tablewright.functions.names import column
from tablewright.llm.corpus import lower_ascii, hash_shard_id
from tablewright.llm.url_model import CLASSES, calibrate, likelihood_ratios
from tablewright.operators.joins import lookup_join
from tablewright.workspace import cut_lineage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "log_ratio", "p_allow", "verdict")


class Rule(NamedTuple):
    """An allow/block rule for a lowercase host and its subdomains, restricted to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    order: int = 4,
    allow_threshold: float = 0.5,
    calibration_folds: int = 5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``log_ratio``, ``p_allow`` and ``verdict``.

    The longest matching rule takes precedence. Ties go to the longer host, then to the blocking rule.
    Two Markov models with contexts of up to ``order`` characters are trained on the URLs that the rules allow and
    block, normalized to lowercase with every digit replaced by 0. One in ``calibration_folds`` normalized URLs is held
    out to calibrate the models' ``log_ratio`` into ``p_allow``. A URL that matches no rule is allowed if ``p_allow``
    is at least ``allow_threshold``.

    If either class is missing from the training set, ``p_allow`` is null and unmatched URLs are allowed. A null URL is
    treated as an empty string. Duplicate rows are preserved, as are all input columns except those replaced by the
    output columns. Empty input produces empty output.

    A sequence of rules is compiled into one expression, which suits hundreds of rules. For rule sets of any size, pass
    a DataFrame with the fields of :class:`Rule`; rows with a null in those fields or an invalid verdict are ignored.
    """
    if order < 0 or calibration_folds < 2:
        raise ValueError("Needs order >= 0 and calibration_folds >= 2.")
    url = col("url").cast("string")
    df = pages.select(
        struct(*map(column, pages.drop(*_OUTPUT_COLUMNS).columns)).alias("row"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        regexp_replace(lower_ascii(coalesce(url, lit(""))), "[0-9]", "0").alias(
            "spelling"
        ),
    )
    df = (
        _join_rules(df, rules)
        if isinstance(rules, DataFrame)
        else df.withColumn("match", _best_rule(rules))
    )

    counts = (count_if(col("match.verdict") == verdict) for verdict in (ALLOW, BLOCK))
    urls_df = cut_lineage(
        df.groupBy("spelling").agg(*(n.alias(name) for n, name in zip(counts, CLASSES)))
    )
    labelled_df = urls_df.filter("accepted + rejected > 0")
    is_holdout = hash_shard_id(calibration_folds, "spelling") == 0
    train_df = labelled_df.filter(~is_holdout)
    ratios_df = cut_lineage(likelihood_ratios(urls_df, train_df, order))

    p_allow = lit(None).cast("double")
    if all(train_df.agg(*map(F.sum, CLASSES)).first()):
        slope, intercept = calibrate(
            labelled_df.filter(is_holdout).join(ratios_df, "spelling")
        )
        p_allow = 1 / (1 + exp(-(slope * col("log_ratio") + intercept)))
    model_verdict = when(p_allow < allow_threshold, BLOCK).otherwise(ALLOW)
    return lookup_join(df, ratios_df, "spelling").select(
        "row.*",
        "host",
        "path",
        col("match.name").alias("rule"),
        "log_ratio",
        p_allow.alias("p_allow"),
        coalesce("match.verdict", model_verdict).alias("verdict"),
    )


def _join_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the same ``match`` column as :func:`_best_rule`, using equi-joins against a rules table.

    Each path is truncated to every prefix length used by the rules for its domains. The cost per URL is therefore
    bounded by its path length, even for a host with many URLs and many rules.
    """
    join_key = struct("host", "path")
    valid_rules = (
        rules.select(*Rule._fields).dropna().filter(col("verdict").isin(ALLOW, BLOCK))
    )
    strictest_verdict = max_by("verdict", col("verdict") == BLOCK).alias("verdict")
    deduped_rules = cut_lineage(
        valid_rules.groupBy(join_key.alias("scope")).agg(strictest_verdict)
    )
    prefix_lengths = deduped_rules.select(
        "scope.host", length("scope.path").alias("length")
    ).distinct()
    max_host_labels = (
        deduped_rules.agg(F.max(size(split("scope.host", "[.]")))).first()[0] or 1
    )

    df = df.withColumn("place", join_key)
    host_suffixes = expr(
        f"transform(sequence(1, {max_host_labels}), n -> substring_index(place.host, '.', -n))"
    )
    domains = (
        df.select("place")
        .distinct()
        .withColumn("host", explode(array_distinct(host_suffixes)))
    )
    prefixes = lookup_join(domains, prefix_lengths, "host").filter(
        "length <= length(place.path)"
    )
    prefixes = prefixes.withColumn("path", left("place.path", "length"))
    matches = lookup_join(
        prefixes.withColumn("scope", join_key), deduped_rules, "scope"
    ).withColumn("name", concat("host", "path"))
    best_match = max_by(
        struct("name", "verdict"), struct(length("name"), length("host"))
    )
    return lookup_join(
        df, matches.groupBy("place").agg(best_match.alias("match")), "place", "left"
    )


def _best_rule(rules: Sequence[Rule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError("A rule must allow or block.")

    def match_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )

    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    )
    return coalesce(
        *map(match_rule, ranked),
        lit(None).cast("struct<name: string, verdict: string>"),
    )
