"""Test mapping exported weights to feature names, using synthetic feature metadata."""

from tablewright.plans.exports.weights import EXPORT_SCHEMA, map_weights_to_features
from tablewright.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, get_executed_plan


def test_accepts_duplicate_json_keys_and_ignores_string_encoded_objects(spark):
    documents = [
        '{"numeric":[{"idx":0,"name":"a"}],"x":1,"x":2}',
        '{"numeric":[{"idx":0,"name":"a","name":" {b}"}]}',
        r'{"numeric":["{\"idx\":0}"]}',
        r'"{\"numeric\":[{\"idx\":0}]}"',
    ]
    exports_df = create_local_dataframe(
        spark,
        [(i, document, [0.5]) for i, document in enumerate(documents)],
        EXPORT_SCHEMA,
    )
    expected = [(0, 0, "numeric", "a", 0.5, 1), (1, 0, "numeric", " {b}", 0.5, 1)]
    assert_same_rows(map_weights_to_features(exports_df).collect(), expected)


def test_wide_model_weights_are_ranked_without_array_position(spark):
    n = 60_000
    metadata_json = (
        '{"numeric":[' + ",".join(f'{{"idx":{idx}}}' for idx in range(n)) + "]}"
    )
    weights_df = map_weights_to_features(
        create_local_dataframe(
            spark,
            [(1, metadata_json, [float(-(idx // 3)) for idx in range(n)])],
            EXPORT_SCHEMA,
        )
    )
    assert "array_position" not in get_executed_plan(weights_df)
    assert sorted(weights_df.select("idx", "weight_rank").collect()) == [
        (idx, idx // 3 * 3 + 1) for idx in range(n)
    ]
