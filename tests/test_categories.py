"""Test value counts, categorical column selection and index encoding."""

import pytest

from tablewright.functions.literals import index_in_list
from tablewright.ml.features import with_indexed_label
from tablewright.operators.categories import select_categoricals
from tablewright.operators.profiling import find_high_cardinality_columns, value_counts
from tablewright.plans.ads.features import category_dictionary
from tablewright.sources.tables import create_local_dataframe
from tests.awkward import NAN
from tests.support import assert_same_rows, get_executed_plan, settings


def test_value_counts_handles_mixed_types_and_arbitrary_column_names(spark):
    rows = [(1, "1", 0.0, True), (1, None, -0.0, None), (None, "", NAN, True)]
    df = create_local_dataframe(
        spark, rows, "value int, column_name string, `a.b` double, n_rows boolean"
    )
    assert_same_rows(
        value_counts(df, df.columns).collect(),
        [("value", "1", 2), ("value", None, 1), ("a.b", "0.0", 2), ("a.b", None, 1)]
        + [("column_name", text, 1) for text in ("1", "", None)]
        + [("n_rows", "true", 2), ("n_rows", None, 1)],
    )
    assert value_counts(df, []).collect() == []


@pytest.mark.parametrize("limit", [0, 1, 70, 200])
def test_cardinality_limit_is_exact(spark, limit):
    cardinalities = {"at": limit, "just_over": limit + 1, "far_over": 20 * limit + 20}
    df = spark.range(10_000).selectExpr(
        *(f"int(try_mod(id, {size})) AS {name}" for name, size in cardinalities.items())
    )
    assert (
        {"far_over"}
        <= find_high_cardinality_columns(df, df.columns, limit)
        <= {"far_over", "just_over"}
    )
    assert {
        name: len(values) for name, values in select_categoricals(df, limit).items()
    } == {"at": limit}


def test_category_counts_do_not_rescan_high_cardinality_columns(spark, tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_executed_plan(category_dictionary(spark, tables))
    assert "site_category" in plan and "WindowGroupLimit" in plan
    assert "device_ip" not in plan


@pytest.mark.parametrize(
    ("texts", "places"),
    [
        (["-1", None, "7"], [2, 0, 1, 3]),
        (["007", "-1"], [2, 1, 2, 2]),
        ([], [0, 0, 0, 0]),
    ],
    ids=["numbers", "padded_number", "nothing"],
)
def test_integer_and_its_string_cast_have_same_index(spark, texts, places):
    df = create_local_dataframe(
        spark, [(7,), (-1,), (None,), (3,)], "number int"
    ).selectExpr("*", "string(number) AS text")
    for name in df.columns:
        assert [
            row[0] for row in df.select(index_in_list(df, name, texts)).collect()
        ] == places


def test_high_cardinality_label_preserves_index_mapping(spark):
    df = spark.range(1500).selectExpr("nullif(int(id % 1000), 7) AS click")
    indexed_df = with_indexed_label(df, "click")
    values = indexed_df.schema["label"].metadata["ml_attr"]["vals"]
    assert values == sorted(
        (str(n) for n in range(1000) if n != 7),
        key=lambda text: (int(text) >= 500, text),
    )
    assert all(
        label is None if click is None else values[label] == str(click)
        for click, label in indexed_df.collect()
    )


def test_index_in_list_handles_long_lists(spark):
    categories = [None, "", *(f"é{n}" for n in range(400))]
    df = create_local_dataframe(spark, zip([*categories, "unseen"]), "text string")
    assert [
        index for (index,) in df.select(index_in_list(df, "text", categories)).collect()
    ] == list(range(403))
