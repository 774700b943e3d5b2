"""Small edge-case test tables. All data, including the malformed text, is synthetic."""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.plans.ads.impressions import IMPRESSION_SCHEMA
from tablewright.plans.churn.extracts import SUBSCRIBER_SCHEMA
from tablewright.plans.engines.logs import READING_SCHEMA
from tablewright.plans.flowers.measurements import FLOWER_SCHEMA

NAN, INF = float("nan"), float("inf")

LINE_ARCHIVE_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]
)
SCHEMAS = {
    "ad_impressions": to_arrow_schema(IMPRESSION_SCHEMA),
    "subscribers": to_arrow_schema(SUBSCRIBER_SCHEMA),
    "flowers": to_arrow_schema(FLOWER_SCHEMA),
    "engine_train": to_arrow_schema(READING_SCHEMA),
    "engine_test": to_arrow_schema(READING_SCHEMA),
    "model_exports": pa.schema(
        {
            "model_id": pa.int64(),
            "attrs_json": pa.string(),
            "weights": pa.list_(pa.float64()),
        }
    ),
    "ad_csv_lines": LINE_ARCHIVE_SCHEMA,
    "subscriber_csv_lines": LINE_ARCHIVE_SCHEMA,
    "flower_csv_lines": LINE_ARCHIVE_SCHEMA,
    "engine_label_lines": LINE_ARCHIVE_SCHEMA,
    "engine_feed_lines": LINE_ARCHIVE_SCHEMA,
}

# The last two strings sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "0",
    "9",
    "10",
    "null",
    "it's",
    "\\",
    "\u00e9",
    "e\u0301",
]
EDGE_CASE_STRINGS += ["\uff5e", "\U0001f33c"]
EDGE_CASE_VALUES = {
    "string": EDGE_CASE_STRINGS,
    "int": [None, 0, 1, -1, 9, 10, 2**31 - 1, -(2**31)],
    "bigint": [None, 0, -5, 2**63 - 1, *range(7_000_000_001, 7_000_000_060)],
    "decimal(20,0)": [None, -1, 10**20 - 1, *range(2**63, 2**63 + 60)],
    "float": [None, NAN, INF, -INF, 0.0, -0.0, *(n / 4 for n in range(1, 30))],
    "double": [None, NAN, INF, -INF, 0.0, -0.0, 0.1, -2.5, 1e-300, 7.0, 12.25],
}
BAD_FIELDS = [
    "",
    " 7",
    "7 ",
    "\t7",
    "+7",
    "-0",
    "007",
    "7.",
    ".5",
    "1e2",
    "1E+2",
    "1e",
    "1e999",
    "-1e999",
    "1e39",
]
BAD_FIELDS += ["NaN", "Infinity", "1.5f", "0x1F", "1_0", "\u0663", "-", ".", "ERR"]
BAD_FIELDS += ["2147483648", "9" * 20, "1" + "0" * 20]

# Listed in file sort order, which is by code point.
FILE_NAMES = [
    "B.txt",
    "a 1+%.txt",
    "a10.txt",
    "a9.txt",
    "z\uff5e.txt",
    "z\U0001f33c.txt",
]


def write_tables(output_dir, rows_by_table):
    """Write every table as Parquet and return the directory. Tables missing from ``rows_by_table`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def to_line_archive(lines_by_file):
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_edge_case_rows():
    rng = random.Random(7)
    distinct_values = [f"v{n}" for n in range(2000)]
    ads = {
        "click": [0, 1, 1, 1, 2, None],
        "hour": [
            25040100,
            25040123,
            25040199,
            25040207,
            2504017,
            250401,
            -25040107,
            -250401,
            2147483647,
            0,
            None,
        ],
        "device_ip": [*distinct_values, *EDGE_CASE_STRINGS],
        "app_domain": [None],
        "c19": [None, *range(70)],
        "c21": [*range(71)],
    }
    subscribers = {
        "churn": [0, 0, 1, 9, None],
        "occupation": [*distinct_values, *[None, "sales, retail"] * 50],
        "year": [2024],
    }
    flowers = {"class": [None, "dune_white", "Dune_White", "marsh_blue", "marsh_blue "]}
    readings = {
        "id": [None, -3, 1, 2, 5, 42, 2**62],
        "cycle": [None, -(2**31), 0, *range(1, 12, 2)],
        "s1": [None],
    }
    idle_engine_rows = [
        {"id": 4, "cycle": None},
        {"id": 4, "cycle": None},
        {"id": 6, "cycle": -2},
    ]
    labels = ["12 ", "", "NA", "  ", " 8", "2147483647 9", "+3", "2147483648", "7"]
    return {
        "ad_impressions": _rows(rng, IMPRESSION_SCHEMA, ads),
        "ad_csv_lines": _make_line_archive(
            rng,
            IMPRESSION_SCHEMA,
            ads | {"app_domain": ["new"], "c1": [0, 77]},
            ",",
            header=True,
        ),
        "subscribers": _rows(rng, SUBSCRIBER_SCHEMA, subscribers),
        "subscriber_csv_lines": _make_line_archive(
            rng, SUBSCRIBER_SCHEMA, subscribers, ",", header=True
        ),
        "flowers": _rows(rng, FLOWER_SCHEMA, flowers),
        "flower_csv_lines": _make_line_archive(rng, FLOWER_SCHEMA, flowers, ","),
        "engine_train": _rows(rng, READING_SCHEMA, readings) + idle_engine_rows,
        "engine_test": _rows(rng, READING_SCHEMA, readings)
        + idle_engine_rows
        + [{"s2": 0.0}, {"s2": -0.0}],
        "engine_feed_lines": _make_line_archive(rng, READING_SCHEMA, readings, " "),
        "engine_label_lines": to_line_archive(
            {name: labels[i::6] for i, name in enumerate(FILE_NAMES)}
        )[::-1],
        "model_exports": _make_model_exports(),
    }


def _rows(rng, schema, values_by_column):
    """Generate random rows with duplicates, one all-null row, and skew: one row makes up a third of the table."""
    candidates = {
        field.name: values_by_column.get(field.name)
        or EDGE_CASE_VALUES[field.dataType.simpleString()]
        for field in schema
    }
    rows = [
        {name: rng.choice(values) for name, values in candidates.items()}
        for _ in range(600)
    ]
    rows += [{}, *rows[:40], *[rows[1]] * 320]
    rng.shuffle(rows)
    return rows


def _make_line_archive(rng, schema, values_by_column, separator, header=False):
    headers = [
        separator.join(schema.names),
        separator.join(schema.names).upper(),
        "other,names",
    ]
    lines_by_file = {
        name: [headers[i % 3]] if header else [] for i, name in enumerate(FILE_NAMES)
    }
    for row in _rows(rng, schema, values_by_column):
        fields = [
            "" if row.get(name) is None else str(row[name]) for name in schema.names
        ]
        fields = [f'"{field}"' if "," in field else field for field in fields]
        if rng.random() < 0.4:
            fields[rng.randrange(len(fields))] = rng.choice(BAD_FIELDS)
        variants = [
            fields,
            fields[: rng.randrange(len(fields))],
            [*fields, "", ""],
            [*fields, "x"],
            ["  "],
            ["\t"],
        ]
        lines_by_file[rng.choice(FILE_NAMES[:-1])].append(
            separator.join(rng.choices(variants, [40, 2, 2, 1, 1, 1])[0])
        )
    archive = to_line_archive(lines_by_file)
    rng.shuffle(archive)
    return archive


def _make_model_exports():
    valid_attrs = {
        "nominal": [
            {"idx": 0, "name": "a", "vals": ["x"]},
            {"idx": 2},
            {"idx": 2, "name": "twin"},
        ],
        "numeric": [
            {"idx": idx, "name": f"n{idx} é"}
            for idx in (1, 3, 4, 5, 6, 7, 99, -1, 2**40)
        ],
    }
    invalid_entries = [
        {"idx": "1"},
        {"idx": 1.0},
        {"idx": 1.5},
        {"idx": True},
        {"IDX": 1},
        {"idx": None},
        7,
        None,
        [1],
    ]
    documents = [
        json.dumps(valid_attrs),
        json.dumps(valid_attrs)[:-2],
        json.dumps(valid_attrs) + " trailing",
        json.dumps(valid_attrs) + "," + json.dumps(valid_attrs),
        json.dumps(valid_attrs).replace('"', "'"),
        json.dumps([valid_attrs]),
        json.dumps(
            {
                "Nominal": valid_attrs["nominal"],
                "numeric": [*invalid_entries, {"idx": 0, "name": None, "Name": "x"}],
            }
        ),
        json.dumps({"nominal": {"idx": 0}, "numeric": [{"idx": 1, "name": ""}]}),
        "",
        "null",
        None,
    ]
    weight_vectors = [[0.5, None, 0.5, NAN, INF, 0.0, -0.0, -1.0], [0.25], [], None]
    exports = [
        (document, weights) for document in documents for weights in weight_vectors
    ]
    return [
        {"model_id": i, "attrs_json": text, "weights": weights}
        for i, (text, weights) in enumerate(exports)
    ]
