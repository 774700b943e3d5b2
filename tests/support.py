"""Helpers shared by the tests."""

import gzip
import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "DOUBLE[]": "array<double>"}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def count_jobs(spark, action):
    """Call ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.execute(sql).fetchall()


def sql_records(sql, data_dir):
    column_names = [field[0] for field in run_sql(f"DESCRIBE {sql}", data_dir)]
    return [dict(zip(column_names, row)) for row in run_sql(sql, data_dir)]


def assert_matches_sql(df, sql, data_dir):
    schema = run_sql(f"DESCRIBE {sql}", data_dir)
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in schema
    ]
    assert_same_rows(df.collect(), run_sql(sql, data_dir))


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, treating NaNs as equal and comparing doubles to nine significant digits."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _same(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    return (1, 0) if value != value else (2, value)


def _same(got, wanted):
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_same, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def pairwise_auc(score_label_pairs):
    """Compute ROC AUC from (score, label) pairs by comparing every positive with every negative."""
    score_label_pairs = list(score_label_pairs)
    negatives = np.array([score for score, label in score_label_pairs if label == 0])
    concordance = [
        np.mean((score > negatives) + (score == negatives) / 2)
        for score, label in score_label_pairs
        if label == 1
    ]
    return float(np.mean(concordance))


def archived_files(data_dir, table):
    """Read a line archive table and map each file name to its lines, ordered by line number."""
    files = {}
    archive = pq.read_table(f"{data_dir}/{table}.parquet").sort_by(
        [("file_name", "ascending"), ("line_no", "ascending")]
    )
    for row in archive.to_pylist():
        files.setdefault(row["file_name"], []).append(row["line"])
    return files


def write_files(output_dir, files):
    """Write text files, compressing those named ``*.gz``, and return the output directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (output_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(output_dir)


def sensor_lines(data_dir, table):
    """Read a Parquet sensor log and format its rows as space-delimited lines."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [
        " ".join("" if value is None else repr(value) for value in row.values()) + "  "
        for row in rows
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
