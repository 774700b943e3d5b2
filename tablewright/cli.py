"""Command-line interface with one subcommand per job and options generated from the job's parameters."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from typing import Any, get_args, get_origin

from tablewright.plans import search
from tablewright.plans.ads import analysis as ads_analysis
from tablewright.plans.ads import ingest as ads_ingest
from tablewright.plans.ads import model as ads_model
from tablewright.plans.ads import streams as ads_streams
from tablewright.plans.churn import extracts as churn_extracts
from tablewright.plans.churn import model as churn_model
from tablewright.plans.engines import feeds as engine_feeds
from tablewright.plans.engines import model as engine_model
from tablewright.plans.engines import scoring as engine_scoring
from tablewright.plans.exports import trees as saved_trees
from tablewright.plans.flowers import model as flower_model
from tablewright.plans.results import JobResult
from tablewright.session import build_session
from tablewright.sources.tables import overwrite_table

Job = Callable[..., JobResult]

JOBS: dict[str, Job] = {
    "ads-convert": ads_ingest.convert_deliveries,
    "ads-validate": ads_ingest.validate_deliveries,
    "ads-store-by-day": ads_ingest.store_by_day,
    "ads-merge": ads_ingest.merge_deliveries,
    "ads-explore": ads_analysis.run_explore_job,
    "ads-explore-log": ads_analysis.explore_log,
    "ads-click": ads_model.run_click_job,
    "ads-train": ads_model.train_click_model,
    "ads-train-wide": ads_model.train_wide_click_model,
    "ads-score": ads_model.score_deliveries,
    "ads-stream-ctr": ads_streams.track_ctr,
    "ads-stream-score": ads_streams.score_impression_feed,
    "churn-load": churn_extracts.load_extracts,
    "churn-drift": churn_extracts.measure_drift,
    "churn-tree": churn_model.run_tree_job,
    "churn-deep-tree": churn_model.run_deep_tree_job,
    "churn-train": churn_model.train_churn_tree,
    "churn-score": churn_model.score_extracts,
    "flowers-logistic": flower_model.run_logistic_job,
    "flowers-ridge": flower_model.run_ridge_job,
    "flowers-penalty-path": flower_model.trace_penalty_path,
    "engines-evaluate": engine_model.run_train_job,
    "engines-formula": engine_model.run_formula_job,
    "engines-train": engine_model.train_life_model,
    "engines-tune": engine_model.run_tune_job,
    "engines-publish": engine_model.run_publish_job,
    "engines-score-published": engine_model.score_with_published_model,
    "engines-assess": engine_scoring.assess_by_horizon,
    "engines-stream-ingest": engine_feeds.ingest_feed,
    "engines-stream-dedup": engine_feeds.drop_resent_readings,
    "engines-stream-latest": engine_feeds.track_last_readings,
    "engines-stream-labels": engine_feeds.track_training_labels,
    "engines-stream-score": engine_scoring.score_feed,
    "engines-stream-fleet": engine_scoring.track_fleet,
    "engines-refresh": engine_scoring.refresh_model,
    "search-settings": search.search_settings,
    "describe-model": saved_trees.describe_model,
}

OPTION_HELP = {
    "deliveries": "headed impression files, plain or compressed, or their line archive",
    "log": "the impression log, as Parquet",
    "parquet": "where to write the typed copy of the deliveries",
    "quarantine": "where to write the rejected lines",
    "compact": "shuffle the rows to get evenly sized files",
    "extracts": "headed subscriber files, or their line archive",
    "subscribers": "the stored subscriber extracts, as Parquet",
    "as_inferred": "take column names and types from the files",
    "measurements": "headerless flower files, or their line archive",
    "penalty": "weight of the squared coefficients against the summed log loss",
    "strengths": "weights of the penalty against the mean log loss",
    "l1_share": "the part of the penalty that is on absolute values",
    "train_log": "sensor files or Parquet table of engines that ran to failure",
    "test_log": "sensor files or Parquet table of the test fleet",
    "labels": "label files of the test fleet, one line per engine in id order",
    "formula": "label and terms of the model",
    "model": "the folder of the saved model",
    "max_depth": "levels of splits in a tree",
    "max_bins": "candidate thresholds per feature",
    "seed": "seed of the learner",
    "n_trees": "number of boosted trees",
    "step_size": "weight of each tree after the first",
    "max_training_rows": "the most labelled rows that the fully grown tree learns from",
    "kind": "the model to tune: churn or rul",
    "source": "the stored subscriber extracts, or the run-to-failure log",
    "depths": "the tree depths to try",
    "tree_counts": "the numbers of boosted trees to try",
    "step_sizes": "the boosting steps to try",
    "n_folds": "the number of folds for cross-validation",
    "fits_at_once": "how many models to fit side by side",
    "band_width": "cycles of remaining life per band",
    "feed": "the folder in which files arrive",
    "target": "where to write the table",
    "table": "the name under which SQL finds the table",
    "n_buckets": "folders into which the table's keys are hashed; it cannot change later",
    "files_per_batch": "the most files to take in one batch; without it, all that wait",
    "poll_seconds": "keep watching the feed at this interval; without it, stop when it is drained",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write or preview its result and any additional tables, and print its report as one JSON line."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    job = JOBS[options["command"]]
    result = job(build_session(), **_build_job_arguments(job, options))
    for suffix, df in {
        "": result.rows,
        **{f"-{name}": table for name, table in result.tables.items()},
    }.items():
        if options["output"]:
            overwrite_table(df, options["output"].rstrip("/") + suffix)
        else:
            df.show()
    print(json.dumps(result.report))


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Model config dataclasses expand to one option per field."""
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Tabular analytics and model jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        for parameter in _get_job_parameters(job):
            if is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--output",
            help="where to write the result rows as Parquet; default: show the first",
        )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    value_type = next(iter(get_args(annotation)), annotation)
    if default is inspect.Parameter.empty:
        parser.add_argument(
            flag, type=value_type, required=True, help=OPTION_HELP[name]
        )
    elif value_type is bool:
        parser.add_argument(flag, action="store_true", help=OPTION_HELP[name])
    else:
        help_suffix = "" if default is None else " (default: %(default)s)"
        nargs = "+" if get_origin(annotation) is Sequence else None
        parser.add_argument(
            flag,
            type=value_type,
            nargs=nargs,
            default=default,
            help=OPTION_HELP[name] + help_suffix,
        )


def _build_job_arguments(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    arguments = {}
    for parameter in _get_job_parameters(job):
        default = parameter.default
        if is_dataclass(default):
            arguments[parameter.name] = type(default)(
                *(options[field.name] for field in fields(default))
            )
        else:
            arguments[parameter.name] = options[parameter.name]
    return arguments
