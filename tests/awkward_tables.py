"""Small edge-case tables for tests. All data is synthetic, including the malformed lines and reports."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.sources import schemas

NAN, INF, BOM = math.nan, math.inf, "\ufeff"

SCHEMAS = {
    "accidents": schemas.ACCIDENT_SCHEMA,
    "accident_updates": schemas.UPDATE_SCHEMA,
    "accident_csv_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "connections": f"connection_id bigint, {' double, '.join(schemas.CONNECTION_FEATURES)} double, label_text string",
    "connection_lines": schemas.LINE_SCHEMA,
    "severity_lines": schemas.LINE_SCHEMA,
    "model_runs": """run_id bigint, model_kind string, random_state bigint, started_at timestamp_ntz,
        elapsed_ms bigint, class_labels array<string>""",
    "binary_scores": schemas.SCORE_LOG_SCHEMA,
    "severity_predictions": """accident_id string, run_id bigint, split_name string, label_index int,
        predicted_index int, scored_at timestamp_ntz""",
    "run_reports": "report_id bigint, report_text string",
}

EDGE_CASE_TIMESTAMPS = [
    "2020-02-29 23:59:59.9999999999",
    "2020-03-08 02:30:00",
    "2021-12-31 23:59:59.5",
    "1582-10-10 00:00:00",
    "2019-02-29 00:00:00",
    "2020-01-01 24:00:00",
    "2020-01-01 23:59:60",
    "2020-01-01 10:00:00.",
    "2020-01-01 10:00:00\n",
    "2020-01-01 10:00:00Z",
    " 2020-01-01 10:00:00",
    "2020-01-01T10:00:00",
    "0000-01-01 00:00:00",
    "2020-1-1 1:00:00",
    "2020-01-01",
    "",
]
EDGE_CASE_WEATHER = [
    "Mostly\u2003Cloudy",
    "Light Freezing Rain",
    "Rain and and Rain",
    "Sand / Dust with Fog!",
    "Heavy\u00a0Rain",
    "HEAVY SNOW",
    "\u017fnow",
    "RA\u0130N",
    "Snow Grains",
    "Blowing ",
    "!!",
    "",
]
EDGE_CASE_NUMBERS = [
    *"1. .5 +3 -0 1e3 1E-400 1e999 NaN Infinity 1d 0x10 1_0 . - e5 \uff11".split(),
    " 7 ",
    "\t7",
    "1 2",
    "",
]
EDGE_CASE_NUMBERS += ["9" * 120, "9" * 400]

EDGE_CASE_FIELDS = {
    "severity": [0, 5, 10, -1],
    "start_time": EDGE_CASE_TIMESTAMPS,
    "distance_mi": [NAN, -0.0, 0.0, 1e-9],
    "description": [
        'says "stop", twice',
        "back\\slash",
        '"',
        ",",
        '"",' * 7000,
        "  padded  ",
    ],
    "street": ["", "\uff5e", "\U0001f6a7", "main", "Main "],
    "side": ["r", "N", ""],
    "zipcode": [
        "02134-0001",
        "1234",
        " 12345",
        "123456",
        "\uff11\uff12\uff13\uff14\uff15",
        "+1234",
    ],
    "airport_code": ["qa", "QA ", ""],
    "temperature_f": [NAN, 1e12],
    "humidity_pct": [NAN],
    "wind_direction": [
        "NNE",
        "nne",
        "VAR",
        "SW",
        "Northwest",
        "calm / variable",
        "SSW ",
        "",
    ],
    "weather_condition": EDGE_CASE_WEATHER,
    "crossing": [True],
    "amenity": [True],
    "sunrise_sunset": ["NIGHT ", "Overnight", "n\u0131ght"],
    "state_code": ["XB"],
}


def write_table(path: Path, rows: list, schema: str, n_files: int = 1) -> None:
    """Write rows (tuples or dicts) to a directory of Parquet files, appending to any existing data."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    path.mkdir(parents=True, exist_ok=True)
    n_existing_files = len(list(path.iterdir()))
    for part in range(n_files):
        table = pa.Table.from_pylist(records[part::n_files], arrow_schema)
        pq.write_table(table, path / f"part-{n_existing_files + part:03}.parquet")


def write_tables(data_dir: Path, n_files: int = 1, **tables: list) -> str:
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", rows, SCHEMAS[name], n_files)
    return str(data_dir)


def make_accident(accident_id: str, **overrides) -> dict:
    """Build a complete accident record from default values and the given overrides."""
    type_defaults = {"string": "x", "int": 2, "double": 1.0, "boolean": False}
    defaults = {
        name: type_defaults[data_type]
        for name, data_type in schemas.ACCIDENT_TYPES.items()
    }
    defaults |= {
        "start_time": "2019-06-01 12:00:00",
        "side": "R",
        "zipcode": "12345",
        "airport_code": "QA",
    }
    return defaults | {"accident_id": accident_id} | overrides


def update(update_id: int, day: int, accident_id: str, **overrides) -> dict:
    return {
        "update_id": update_id,
        "updated_at": datetime(2022, 1, day),
    } | make_accident(accident_id, **overrides)


def csv_line(values) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_line_rows(lines: list[str]) -> list[tuple]:
    return [
        (line_id, f"file-{line_id % 3}.csv", line) for line_id, line in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "accidents": [_generate_edge_case_accident(rng, f"A-{i}") for i in range(600)],
        "accident_updates": _generate_updates(rng),
        "accident_csv_lines": _generate_export_lines(rng),
        "connections": _generate_connections(rng),
        "connection_lines": _generate_training_lines(
            rng, 41, ["normal", "normal", "anomaly", "Normal", "normal "]
        ),
        "severity_lines": _generate_training_lines(
            rng, 36, ["Minor", "Moderate", "Major", "Severe", "moderate", "5"]
        ),
        "model_runs": [
            (1, "tree", -(2**63), datetime(2022, 5, 1), 10, ["0.0", "1.0"]),
            (2, "logistic", 2, datetime(2022, 5, 1), 20, None),
            (3, "forest", 2**63 - 1, datetime(2022, 5, 1), 30, ["1.0", None, "2.0"]),
            (4, "forest", 4, datetime(2022, 5, 1), None, []),
            (5, "tree", 5, datetime(2022, 5, 1), 50, ["1.0", "0.0"]),
            (6, "tree", 6, datetime(2022, 5, 1), 60, ["1.0", "0.0"]),
        ],
        "binary_scores": _generate_scores(rng),
        "severity_predictions": [
            (
                f"A-{rng.choice([0, 0, rng.randrange(700)])}",
                rng.choice([1, 2, 3, 3, 4, 99]),
                rng.choice(["train", "test", "test", "other"]),
                rng.choice([0, 0, 1, 2, 7, -1, None]),
                rng.choice([0, 0, 1, 3, None]),
                None,
            )
            for _ in range(500)
        ],
        "run_reports": list(enumerate(_generate_reports())),
    }


def _generate_edge_case_accident(rng: random.Random, accident_id: str) -> dict:
    airport = rng.choice(["QA", "QA", "QB", "DRY"])
    fields = {
        "severity": rng.randint(1, 4),
        "start_time": str(
            datetime(2015, 6, 1) + timedelta(hours=rng.randrange(62_000))
        ),
        "street": f"Street {rng.randrange(300)}",
        "side": rng.choice("RRL"),
        "airport_code": airport,
        "temperature_f": rng.uniform(-10, 100),
        "precipitation_in": None if airport == "DRY" else rng.choice([None, 0.0, 0.25]),
    }
    fields |= {
        name: rng.choice([*values, None])
        for name, values in EDGE_CASE_FIELDS.items()
        if rng.random() < 0.15
    }
    return make_accident(accident_id, **fields)


def _generate_updates(rng: random.Random) -> list[dict]:
    ids = [
        f"A-{rng.choice([3, rng.randrange(560, 640), rng.randrange(560, 640)])}"
        for _ in range(240)
    ]
    rows = [
        update(i, rng.randint(1, 4), **_generate_edge_case_accident(rng, id_))
        for i, id_ in enumerate(ids)
    ]
    rows += rng.choices(rows, k=40) + [rows[0]] * 100
    return rng.sample(rows, len(rows))


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    def raw_line(**overrides) -> str:
        return ",".join(map(str, make_accident("A-raw", **overrides).values()))

    records = [
        csv_line(_generate_edge_case_accident(rng, f"A-{i % 90}").values())
        for i in range(120)
    ]
    records += [
        raw_line(distance_mi=text)
        for text in [*EDGE_CASE_NUMBERS, '"2.5"', '""', '"2,5"']
    ]
    records += [
        raw_line(severity=text, stop="yes")
        for text in ("2147483648", "-2147483648", "+2", "2.0", "0" * 12)
    ]
    records += [
        raw_line(bump=text)
        for text in ("TRUE", "fAlSe", "t", "1", "fal\u017fe", '"true"')
    ]
    records += [
        raw_line(description=text)
        for text in ('5" pipe', 'a""b', '"open', '"closed" early', ' "a,b"', '"\\"')
    ]
    records += [
        raw_line(astronomical_twilight='"cut'),
        raw_line() + ",",
        raw_line()[:40],
        raw_line().removeprefix("A-raw"),
        "",
        " ",
    ]
    header = ",".join(schemas.ACCIDENT_HEADER)
    exports = {
        "b.csv": [BOM + header, *records[::2], header],
        "a.csv": [header.lower(), *records[1::2]],
    }
    lines = [
        (name, *line)
        for name, content in exports.items()
        for line in enumerate(content, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_features(rng: random.Random, width: int) -> list[float]:
    leading_features = [
        rng.choice([-1.0, -0.0, 0.0, 5.0]),
        0.1,
        rng.choice([3.0, 2.0]),
        rng.lognormvariate(0, 4),
    ]
    return leading_features + [float(rng.randrange(i)) for i in range(4, width)]


def _generate_connections(rng: random.Random) -> list[tuple]:
    rows = [_generate_features(rng, 41) for _ in range(400)]
    rows[0][2], rows[1][15], rows[2][40] = NAN, INF, -INF
    return [
        (
            i,
            *features,
            (
                "normal"
                if features[30] < rng.uniform(8, 22)
                else rng.choice(["flood", "Normal", ""])
            ),
        )
        for i, features in enumerate(rows)
    ]


def _generate_training_lines(
    rng: random.Random, width: int, labels: list[str]
) -> list[tuple]:
    def line(field_index: int = 0, text: str = "0") -> str:
        fields = [*map(str, _generate_features(rng, width)), rng.choice(labels)]
        fields[field_index] = text
        return ",".join(fields)

    lines = [line() for _ in range(150)] + [
        line(i, text) for text in EDGE_CASE_NUMBERS for i in (0, width - 1)
    ]
    lines += [
        "",
        BOM,
        BOM + line(),
        BOM * 2 + line(),
        line(-1, ""),
        line(-1, " "),
        line() + ",",
        "," * width,
    ]
    return make_line_rows([*lines, line() * 300, *[lines[0]] * 20])


def _generate_scores(rng: random.Random) -> list[tuple]:
    def make_row(
        run_id: int, split_name: str, label: int | None, score: float | None
    ) -> tuple:
        ts = datetime(2022, 3, 13) + timedelta(
            minutes=30 * rng.randrange(9), microseconds=-rng.randrange(2)
        )
        return (
            rng.randrange(380, 420),
            run_id,
            split_name,
            label,
            score,
            rng.choice([ts, ts, ts, None]),
        )

    edge_case_scores = [None, NAN, INF, -INF, 0.0, -0.0, 0.5, 0.5, -3.0, 1e300]
    rows = [
        make_row(
            rng.choice([1, 2, 2, 3, 99]),
            rng.choice(["train", "train", "test", "other"]),
            rng.choice([0, 0, 0, 1, 1, 1, 2, None]),
            rng.choice(
                [
                    rng.choice(edge_case_scores),
                    rng.random(),
                    0.5 + rng.randrange(50) * 2e-16,
                ]
            ),
        )
        for _ in range(900)
    ]
    rows += [make_row(5, "train", 0, rng.random()) for _ in range(9)] + [
        make_row(6, "test", 1, 0.5)
    ]
    rows += [
        make_row(7, "train", label, score)
        for label, score in [(1, 0.9), (0, 0.8), (0, 0.7), (1, 0.6)]
    ]
    return rows + [make_row(8, "train", label, 0.3) for label in (0, 1, 1)] + rows[:50]


def _generate_reports() -> list[str]:
    def make_report(*lines: str, seed: str = "1", newline: str = "\n") -> str:
        return newline.join(
            [f"Seed used: {seed}", *lines, f"Time taken(ms): {len(''.join(lines))}", ""]
        )

    def make_logistic_report(
        weights: str, auc: str = "0.99", intercept: str = "0.5"
    ) -> str:
        return make_report(
            f"Coefficients: {weights}",
            f"Intercept: {intercept}",
            f"Area Under ROC: {auc}",
        )

    malformed_weights = """(41,[3,3],[1,2]) (41,[4,3],[1,2]) (41,[41],[1]) (40,[1],[1]) (41,[1,2],[1]) (41,[1],[NaN])
        (41,[1],[1e999]) (41,[-1],[1]) (41,[1,],[1,]) (41,[1],[1])x [1,2] []""".split()
    return [
        *map(make_logistic_report, [*malformed_weights, ""]),
        make_logistic_report("(41,[],[])", auc="NaN"),
        make_logistic_report("(41,[0],[-0.0])", intercept="Infinity"),
        *[
            make_logistic_report(
                "(41,[0,30,40],[-1.5,8.0E-2,+.01])", auc="0.9", intercept="-1"
            )
        ]
        * 2,
        make_logistic_report(
            "[" + ",".join(str(i % 3 - 1) for i in range(41)) + "]", auc="9e-1"
        ),
        *[
            make_report(seed=seed)
            for seed in (str(2**63), str(-(2**63)), "1.0", " 1", "+7", "")
        ],
        *[
            make_report(f"Test Accuracy = {number}")
            for number in EDGE_CASE_NUMBERS[:-2]
        ],
        make_report(
            "Test Accuracy = junk",
            "Test Accuracy = 0.5",
            " Train Accuracy = 0.1",
            "note: Coefficients: []",
        ),
        make_report(
            "Test Recall = 0.25",
            "Recall = 0.75",
            "Train Accuracy = 0.5",
            newline="\r\n",
        ),
        make_report("Test Recall = ", "Train Error = 0.5\rTrain Accuracy = 0.5"),
        "Time taken(ms): 5\nSeed used: 3",
        "Seed used: 1\nTest Acc",
        "",
    ]
