"""Tests for text sources, line archives and Parquet output. Malformed lines are synthetic test data."""

import csv
import io
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id
from pyspark.sql.types import StructType

from tablewright.plans.ads.impressions import IMPRESSION_FILE_LAYOUT
from tablewright.plans.engines.logs import SENSOR_FILE_LAYOUT
from tablewright.plans.flowers.measurements import FLOWER_FILE_LAYOUT
from tablewright.sources.lines import (
    read_body_lines,
    read_first_header,
    read_numbered_lines,
    stream_body_lines,
)
from tablewright.sources.records import TextLayout, read_records, stream_records
from tablewright.sources.tables import overwrite_table
from tablewright.streaming.sinks import append_rows
from tests.awkward import INF
from tests.support import (
    archived_files,
    assert_same_rows,
    get_executed_plan,
    settings,
    write_files,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "1",
}


def parse(spark, directory, lines, schema, **options):
    path = write_files(directory, {"made-up.txt": lines})
    return read_records(spark, path, TextLayout(StructType.fromDDL(schema), **options))


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {"+7": 7, "-0": 0, "007": 7, "2147483647": 2**31 - 1},
            [" 7", "7 ", "7.0", "1e2", "2147483648", "-"],
        ),
        (
            "decimal(20,0)",
            {"9" * 20: Decimal("9" * 20), "0" * 30 + "5": Decimal(5)},
            ["1" + "0" * 20, "1.0", "٣"],
        ),
        (
            "float",
            {"7.": 7.0, ".5": 0.5, "-1E+2": -100.0, "1e39": INF},
            ["NaN", "Infinity", "1.5f", "0x1p3", ".", "1e"],
        ),
        ("string", {" a ": " a ", '"a"': '"a"', "null": "null", "\\": "\\"}, [""]),
    ],
)
def test_fields_are_parsed_strictly(spark, tmp_path, data_type, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    lines = [f"{index},{text}" for index, text in enumerate(expected)]
    records_df = parse(spark, tmp_path, lines, f"place int, value {data_type}")
    assert_same_rows(records_df.collect(), enumerate(expected.values()))


def test_malformed_rows_are_kept_regardless_of_column_pruning(spark, tmp_path):
    lines = ["1 1 0.5 0.25  ", "2 2", "", "   ", "3  0.5", "junk"]
    records_df = parse(
        spark, tmp_path, lines, "id int, cycle int, a float, b float", separator=" "
    )
    assert_same_rows(
        records_df.collect(),
        [(1, 1, 0.5, 0.25), (2, 2, None, None), (3, None, 0.5, None), (None,) * 4],
    )
    assert records_df.select("b").count() == 4


def test_quoted_fields_can_contain_separators_and_quotes(spark, tmp_path):
    lines = ["a,b.c,d-e", '"x, y","7",""', '"say ""hi"", ok",8,back\\', '5" disk,9,","']
    records_df = parse(
        spark,
        tmp_path,
        lines,
        "a string, `b.c` int, `d-e` string",
        header=True,
        quoting=True,
    )
    assert_same_rows(
        records_df.collect(),
        [("x, y", 7, None), ('say "hi", ok', 8, "back\\"), ('5" disk', 9, ",")],
    )


def test_csv_writer_output_round_trips(spark, tmp_path):
    rng, buffer = random.Random(2), io.StringIO()
    rows = [
        (
            i,
            *(
                "".join(rng.choices('a ,"\\é', k=rng.randrange(5))) or None
                for _ in "ab"
            ),
        )
        for i in range(2000)
    ]
    rows.append((-1, 'long, "text" ' * 20_000, None))
    csv.writer(buffer).writerows(rows)
    records_df = parse(
        spark,
        tmp_path,
        buffer.getvalue().splitlines(),
        "id int, a string, b string",
        quoting=True,
    )
    assert_same_rows(records_df.collect(), rows)


def test_only_first_line_of_each_file_is_skipped_as_header(spark, tmp_path):
    files = {
        "blank.csv": ["", "1"],
        "twice.csv": ["name", "name", "\t"],
        "alone.csv": ["name"],
        "empty.csv": [],
    }
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
            "spark.sql.files.maxPartitionNum": "1",
        },
    ):
        path = write_files(tmp_path / "in", files)
        batch_rows = read_body_lines(spark, path, header=True).collect()
        stream_rows = append_rows(
            stream_body_lines(spark, path, header=True), f"{tmp_path}/out"
        ).collect()
    for rows in (batch_rows, stream_rows):
        assert_same_rows(
            rows, [("blank.csv", "1"), ("twice.csv", "name"), ("twice.csv", "\t")]
        )


@pytest.mark.parametrize("suffix", ["", ".gz"])
def test_many_files_with_headers_are_read_without_python_udfs(spark, tmp_path, suffix):
    files = {f"{number}.csv{suffix}": ["-1", number] for number in range(60)}
    records_df = read_records(
        spark,
        write_files(tmp_path, files),
        TextLayout(StructType.fromDDL("n int"), header=True),
    )
    assert records_df.sparkSession is spark and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(records_df)
    )
    assert_same_rows(records_df.collect(), zip(range(60)))


def test_filter_does_not_duplicate_split_expression(spark, tmp_path):
    records_df = parse(spark, tmp_path, ["1,2"], "a int, b int").where(
        "a > 0 AND b > 0"
    )
    assert get_executed_plan(records_df).count("split(") == 1


@pytest.mark.parametrize("suffix", ["", ".gz"])
@pytest.mark.parametrize(
    ("table", "layout"),
    [
        ("ad_csv_lines", IMPRESSION_FILE_LAYOUT),
        ("flower_csv_lines", FLOWER_FILE_LAYOUT),
        ("engine_feed_lines", SENSOR_FILE_LAYOUT),
    ],
)
def test_text_files_and_line_archive_yield_same_records(
    spark, awkward_tables, tmp_path, table, layout, suffix
):
    files = {
        name + suffix: lines
        for name, lines in archived_files(awkward_tables, table).items()
    }
    with settings(spark, SMALL_SPLITS_CONF):
        file_rows = read_records(spark, write_files(tmp_path, files), layout).collect()
    assert_same_rows(
        file_rows,
        read_records(spark, f"{awkward_tables}/{table}.parquet", layout).collect(),
    )


def test_lines_are_numbered_across_splits(spark, awkward_tables, tmp_path):
    archive_path = f"{awkward_tables}/ad_csv_lines.parquet"
    path = write_files(
        tmp_path / "with space", archived_files(awkward_tables, "ad_csv_lines")
    )
    with settings(spark, SMALL_SPLITS_CONF):
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        assert_same_rows(
            read_numbered_lines(spark, path).collect(),
            read_numbered_lines(spark, archive_path).collect(),
        )
        assert read_first_header(spark, path) == read_first_header(spark, archive_path)
        filtered_dfs = [
            read_numbered_lines(spark, source).where("hash(line) > 0")
            for source in (path, archive_path)
        ]
    assert_same_rows(*(df.collect() for df in filtered_dfs))


def test_same_named_files_in_different_directories_are_numbered_separately(
    spark, tmp_path
):
    write_files(tmp_path / "monday", {"part.txt": ["a", "", "b"]})
    write_files(tmp_path / "mother", {"part.txt": ["c"]})
    assert_same_rows(
        read_numbered_lines(spark, f"{tmp_path}/*/part.txt").collect(),
        [
            ("monday/part.txt", 1, "a"),
            ("monday/part.txt", 2, ""),
            ("monday/part.txt", 3, "b"),
        ]
        + [("mother/part.txt", 1, "c")],
    )


def test_single_compressed_file_is_repartitioned(spark, tmp_path):
    path = write_files(tmp_path, {"one.csv.gz": map(str, range(1000))})
    assert read_body_lines(spark, path, header=False).rdd.getNumPartitions() >= 8


def test_only_large_files_are_repartitioned_among_many_compressed_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tablewright.sources.lines._LARGE_FILE_BYTES", 1000)
    files = {
        f"small{i}.gz": range(21) for i in range(spark.sparkContext.defaultParallelism)
    }
    files |= {"large.gz": range(5001), "plain.csv": range(5001)}
    df = read_body_lines(spark, write_files(tmp_path, files), header=True).withColumn(
        "task", spark_partition_id()
    )
    stats_df = df.groupBy("file_name").agg(count("*"), count_distinct("task") > 1)
    assert_same_rows(
        stats_df.collect(),
        [(name, len(lines) - 1, name == "large.gz") for name, lines in files.items()],
    )


@pytest.mark.parametrize("read", [read_records, stream_records])
def test_rejects_parquet_read_as_text_or_with_missing_columns(spark, tmp_path, read):
    spark.range(3).write.parquet(f"{tmp_path}/ids")
    with pytest.raises(ValueError, match="is not text"):
        read(spark, f"{tmp_path}/ids", SENSOR_FILE_LAYOUT)
    with pytest.raises(ValueError, match="lacks the columns cycle"):
        read(spark, f"{tmp_path}/ids/*.parquet", SENSOR_FILE_LAYOUT)


def test_overwrite_replaces_all_existing_partitions(spark, tmp_path):
    path = f"{tmp_path}/table"
    overwrite_table(spark.range(5).selectExpr("id", "int(id) AS day"), path, ["day"])
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        written_df = overwrite_table(
            spark.range(2).selectExpr("id", "int(nullif(id, 0)) AS day"), path, ["day"]
        )
    assert_same_rows(written_df.collect(), [(0, None), (1, 1)])


def test_overwrite_rejects_unrelated_files_and_own_input_path(spark, tmp_path):
    unrelated_dir = write_files(tmp_path / "foreign", {"notes.txt": ["keep"]})
    for path in (unrelated_dir, f"{unrelated_dir}/notes.txt"):
        with pytest.raises(FileExistsError):
            overwrite_table(spark.range(1), path)
    assert (tmp_path / "foreign" / "notes.txt").exists()

    source_df = overwrite_table(spark.range(3), f"{tmp_path}/the source")
    with pytest.raises(ValueError, match="read from it"):
        overwrite_table(source_df.where("id > 0"), f"{tmp_path}/the source/")
    assert source_df.count() == 3


def test_overwrite_rejects_existing_table_with_different_schema(spark, tmp_path):
    days_df = spark.range(3).selectExpr("id", "int(id) AS day")
    for name, partition_by in (("plain", []), ("by_day", ["day"])):
        existing_df = overwrite_table(days_df, f"{tmp_path}/{name}", partition_by)
        with pytest.raises(FileExistsError):
            overwrite_table(spark.range(1), f"{tmp_path}/{name}")
        assert existing_df.count() == 3


def test_overwrite_detects_existing_files_in_path_with_glob_characters(spark, tmp_path):
    unrelated_dir = write_files(tmp_path / "[old]", {"notes.txt": ["keep"]})
    with pytest.raises(FileExistsError):
        overwrite_table(spark.range(1), unrelated_dir)
