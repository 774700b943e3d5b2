"""Mapping of exported model weight vectors to feature names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tablewright.sources.tables import read_table, table_path

EXPORT_SCHEMA = "model_id bigint, attrs_json string, weights array<double>"

# Keys in the attribute metadata JSON that hold arrays of features.
_ATTRIBUTE_TYPES = ("nominal", "numeric")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def map_weights_to_features(exports_df: DataFrame) -> DataFrame:
    """Return one row per feature in ``attrs_json`` whose ``idx`` is a valid index into its model's ``weights``.

    ``weight_rank`` is 1 for a model's largest finite weight; ties share a rank. Models without valid
    attribute metadata produce no rows, and duplicate JSON keys resolve to the last value. Each export is
    processed within its own row, so there is no shuffle.
    """
    with_sentinel_df = _with_column_evaluated_once(
        exports_df, "seal", concat(lit("#"), xxhash64("attrs_json").cast("string"))
    )
    parsed_df = _with_column_evaluated_once(
        with_sentinel_df, "document", _valid_json_or_null(col("attrs_json"))
    )
    sorted_entries_df = _with_column_evaluated_once(
        parsed_df,
        "entries",
        sort_array(
            concat(*map(_extract_attribute_entries, _ATTRIBUTE_TYPES)), asc=False
        ),
    )

    def rank_if_tie_group_start(entry: Column, index: Column) -> Column:
        return when(
            (index == 0) | ~entry.finite.eqNullSafe(get("entries", index - 1).finite),
            index + 1,
        )

    def build_tie_group(rank: Column, index: Column) -> Column:
        next_rank = coalesce(get("ranks", index + 1), size("entries") + 1)
        return struct(
            rank.alias("rank"), F.slice("entries", rank, next_rank - rank).alias("tied")
        )

    ranked_df = _with_column_evaluated_once(
        sorted_entries_df,
        "ranks",
        array_compact(transform("entries", rank_if_tie_group_start)),
    )
    tie_groups_df = ranked_df.select(
        "model_id", inline(transform("ranks", build_tie_group))
    )
    return tie_groups_df.select("model_id", "rank", inline("tied")).selectExpr(
        "model_id",
        "idx",
        "kind",
        "name",
        "weight",
        "if(finite IS NULL, NULL, rank) AS weight_rank",
    )


def _with_column_evaluated_once(
    df: DataFrame, col_name: str, expr: Column
) -> DataFrame:
    """Add a column via a single-row generator so Spark evaluates it once, however often it is referenced."""
    return df.withColumn(col_name, explode(array(expr)))


def _valid_json_or_null(json_str: Column) -> Column:
    """Return ``json_str`` if it is exactly one valid JSON value, otherwise null.

    Strings that look like JSON objects are prefixed with the sentinel from the ``seal`` column.
    """
    escaped_json = regexp_replace(
        json_str, lit(r'"(?=\s*\{)'), concat(lit('"'), "seal")
    )
    # Spark's parser stops after the first value, so append a sentinel to detect trailing content:
    # it is the second array element only if the first value spans the entire input.
    parsed_array = from_json(
        concat(lit("["), escaped_json, lit(',"'), "seal", lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return get(
        get(
            F.filter(
                array(parsed_array), lambda elements: get(elements, 1) == col("seal")
            ),
            0,
        ),
        0,
    )


def _extract_attribute_entries(kind: str) -> Column:
    def build_feature_struct(entry: Column) -> Column:
        weight = get("weights", entry["idx"])
        return struct(
            when(F.abs(weight) < float("inf"), weight).alias("finite"),
            entry["idx"].alias("idx"),
            lit(kind).alias("kind"),
            replace(entry["name"], "seal").alias("name"),
            weight.alias("weight"),
        )

    json_entries = coalesce(
        from_json("document", f"`{kind}` array<string>", _STRICT_JSON_OPTIONS)[kind],
        array(),
    )
    entries = transform(
        json_entries,
        lambda json_str: from_json(
            json_str, "idx int, name string", _STRICT_JSON_OPTIONS
        ),
    )
    return transform(
        F.filter(
            entries, lambda entry: entry["idx"].between(0, array_size("weights") - 1)
        ),
        build_feature_struct,
    )


def named_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Apply :func:`map_weights_to_features` to all stored exports."""
    return map_weights_to_features(
        read_table(spark, table_path(tables, "model_exports"), EXPORT_SCHEMA)
    )
