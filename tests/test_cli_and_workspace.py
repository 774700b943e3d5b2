"""Test the CLI, model persistence and workspace paths for intermediate results."""

import json
from types import SimpleNamespace

import pytest
from pyspark.ml import PipelineModel

from tablewright.cli import JOBS, main
from tablewright.ml.features import FeatureEncoder
from tablewright.ml.store import load_model, save_model
from tablewright.plans.ads.analysis import explore_log
from tablewright.plans.ads.sql import EXPLORATION_REPORTS
from tablewright.plans.churn.extracts import extracts_path, subscribers_path
from tablewright.plans.engines.logs import holdout_log_path, labels_path, train_log_path
from tablewright.workspace import CHECKPOINT_DIR_KEY, scratch_path, get_shared_folder
from tests.support import archived_files, assert_matches_sql, write_files


def make_stub_session(master, checkpoint_dir=None):
    """Create a minimal SparkSession stub for resolving the shared directory."""
    recorded_dirs = []
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: recorded_dirs[0] if recorded_dirs else None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf={CHECKPOINT_DIR_KEY: checkpoint_dir})


@pytest.mark.parametrize("command", JOBS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert "--output" in capsys.readouterr().out


def test_command_writes_output_and_prints_report(spark, small_tables, tmp_path, capsys):
    input_dir = write_files(
        tmp_path / "in", archived_files(small_tables, "flower_csv_lines")
    )
    main(
        [
            "flowers-ridge",
            "--measurements",
            input_dir,
            "--penalty",
            "0.5",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    test_df = spark.read.parquet(f"{tmp_path}/out").filter("is_test")
    report = json.loads(capsys.readouterr().out)
    assert (
        report["test_accuracy"]
        == test_df.filter("class = predicted_class").count() / test_df.count()
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out-confusion_matrix")
        .groupBy()
        .sum("n_rows")
        .first()[0]
        == test_df.count()
    )


def test_log_exploration_supports_arbitrary_paths(spark, small_tables, tmp_path):
    input_dir = write_files(
        tmp_path / "in", archived_files(small_tables, "ad_csv_lines")
    )
    main(
        [
            "ads-explore",
            "--deliveries",
            input_dir,
            "--parquet",
            f"{tmp_path}/any name",
            "--output",
            f"{tmp_path}/first",
        ]
    )
    main(
        [
            "ads-explore-log",
            "--log",
            f"{tmp_path}/any name",
            "--output",
            f"{tmp_path}/second",
        ]
    )
    for output in ("first", "second"):
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{output}"),
            EXPLORATION_REPORTS,
            small_tables,
        )
    rows = (
        explore_log(spark, f"{tmp_path}/any name").rows.dropna(subset="item").collect()
    )
    for report in ("banner_pos", "hr", "distinct"):
        keys = [
            row.n if report == "distinct" else int(row.item)
            for row in rows
            if row.report == report
        ]
        assert keys == sorted(keys)


def test_cli_accepts_parameter_grid_and_fold_options(
    spark, small_tables, tmp_path, capsys
):
    main(
        [
            "churn-tree",
            "--extracts",
            extracts_path(small_tables),
            "--depths",
            "2",
            "1",
            "--n-folds",
            "2",
        ]
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["best_depth"] in (1, 2)
    log_args = [
        "--train-log",
        train_log_path(small_tables),
        "--test-log",
        holdout_log_path(small_tables),
    ]
    path_args = [
        "--labels",
        labels_path(small_tables),
        "--model",
        f"{tmp_path}/model",
        "--output",
        f"{tmp_path}/out",
    ]
    main(
        [
            "engines-tune",
            *log_args,
            *path_args,
            *"--tree-counts 1 2 --depths 1 --step-sizes 0.5 --n-folds 2".split(),
        ]
    )
    assert [
        row[:3] for row in sorted(spark.read.parquet(f"{tmp_path}/out").collect())
    ] == [(1, 1, 0.5), (2, 1, 0.5)]


def test_cli_accepts_hyperparameters_and_save_rejects_non_model_directory(
    spark, small_tables, tmp_path
):
    model_path = f"{tmp_path}/model"
    main(
        [
            "engines-train",
            "--train-log",
            train_log_path(small_tables),
            "--model",
            model_path,
            "--n-trees",
            "2",
        ]
    )
    model = load_model(spark, model_path)
    assert (model.stages[-1].getNumTrees, model.stages[-1].getMaxDepth()) == (2, 5)
    with pytest.raises(FileExistsError):
        save_model(spark, model, str(tmp_path))


def test_describe_model_reports_tree_nodes_and_feature_importances(
    spark, small_tables, tmp_path, capsys
):
    main(
        [
            "churn-train",
            "--subscribers",
            subscribers_path(small_tables),
            "--model",
            f"{tmp_path}/model",
        ]
    )
    main(
        [
            "describe-model",
            "--model",
            f"{tmp_path}/model",
            "--output",
            f"{tmp_path}/nodes",
        ]
    )
    report = json.loads(capsys.readouterr().out.splitlines()[-1])
    nodes = spark.read.parquet(f"{tmp_path}/nodes").collect()
    assert len(report["trees"].splitlines()) == len(nodes) > 1
    used_features = {
        entry["feature"] for entry in report["feature_weights"] if entry["weight"]
    }
    assert used_features == {node.feature for node in nodes if node.feature}


def test_load_model_defaults_to_latest_complete_version(spark, tmp_path):
    model_path = f"{tmp_path}/model"
    with pytest.raises(FileNotFoundError):
        load_model(spark, model_path)
    first_model, second_model = (
        PipelineModel([FeatureEncoder([name])]) for name in ("a", "b")
    )
    save_model(spark, first_model, model_path)
    (tmp_path / "model" / "v000002" / "metadata").mkdir(parents=True)
    assert load_model(spark, model_path).uid == first_model.uid
    save_model(spark, second_model, model_path)
    assert load_model(spark, model_path).uid == second_model.uid
    assert load_model(spark, f"{model_path}/v000001").uid == first_model.uid


def test_scratch_paths_are_unique_and_under_configured_directory():
    cluster_session = make_stub_session("yarn", "hdfs:///shared/")
    first_path = scratch_path(cluster_session, "model")
    second_path = scratch_path(cluster_session, "model")
    assert first_path != second_path
    assert first_path.startswith("hdfs:///shared/tablewright/model-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_directory(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_stub_session(master))


def test_local_session_reuses_temporary_directory():
    local_session = make_stub_session("local[4]")
    assert get_shared_folder(local_session) == get_shared_folder(local_session)
