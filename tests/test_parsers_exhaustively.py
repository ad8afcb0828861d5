"""Compare the parsers with Python's built-in parsers on all short strings of syntactically significant characters."""

import csv
import math
from itertools import product
from classmill.runtime.frames import create_local_dataframe
from classmill.sources.training_files import TrainingLayout, parse_examples
from tests.helpers import assert_same_rows


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def parse_csv_with_python(line: str) -> list[str] | None:
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None


def parse_number_with_python(text: str) -> float | None:
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def test_training_file_number_parsing_matches_python(spark):
    inputs = generate_all_strings("9.e+- d", 5)
    lines_df = create_local_dataframe(
        spark, [(text, f"{text},normal") for text in inputs], "text string, line string"
    )
    parsed_df = parse_examples(lines_df, TrainingLayout(1, ("normal",))).selectExpr(
        "text", "features[0]"
    )
    assert_same_rows(
        parsed_df,
        [
            (text, parse_number_with_python(text))
            for text in inputs
            if parse_number_with_python(text) is not None
        ],
    )
