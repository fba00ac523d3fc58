"""Tests for column expressions, using synthetic edge-case inputs."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from shelfrank.errors import SettingError
from shelfrank.functions.numbers import comparable, finite_number, whole_number
from shelfrank.functions.payloads import (
    _normalize_to_json,
    parse_payload_items,
    payload_value_kinds,
)
from shelfrank.functions.recency import DecayConfig, age_in_days, recency_weight
from shelfrank.functions.text import split_csv_record, fold_spelling, unquote_cell
from shelfrank.functions.times import parse_event_date, parse_event_time
from shelfrank.runtime import create_local_df


@pytest.fixture
def apply(spark):
    def apply_to_values(column_fn, values, data_type="string"):
        df = create_local_df(
            spark, enumerate(values), f"index int, value {data_type}"
        ).repartition(2)
        return [
            row.result
            for row in sorted(
                df.select("index", column_fn(F.col("value")).alias("result")).collect()
            )
        ]

    return apply_to_values


def test_timestamp_parsing_is_strict_and_drops_time_zone(apply):
    cases = {
        "2023-06-20 10:11:12": datetime(2023, 6, 20, 10, 11, 12),
        "2023-06-20 10:11:12.5 UTC": datetime(2023, 6, 20, 10, 11, 12, 500000),
        "2023-06-20 23:59:59.999999 GMT +0100": datetime(
            2023, 6, 20, 23, 59, 59, 999999
        ),
        "2023-09-03 00:30:00 +05:30": datetime(2023, 9, 3, 0, 30),
        "2024-02-29 00:00:00 ": datetime(2024, 2, 29),
        **dict.fromkeys(
            [
                None,
                "",
                "2023-06-20",
                "2023-06-20T10:11:12",
                " 2023-06-20 10:11:12",
                "2023-6-20 10:11:12",
            ]
        ),
        **dict.fromkeys(
            [
                "2023-02-29 00:00:00",
                "2023-06-20 24:00:00",
                "2023-06-20 10:11:60",
                "0000-01-01 00:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2023-06-20 10:11:12.",
                "2023-06-20 10:11:12.1234567",
                "2023-06-20 10:11:12Z",
            ]
        ),
        **dict.fromkeys(
            ["2023-06-20 10:11:12\n", "2023-06-20  10:11:12", "1687512345678"]
        ),
    }
    assert apply(parse_event_time, cases) == list(cases.values())
    assert apply(parse_event_date, cases) == [
        timestamp and timestamp.date() for timestamp in cases.values()
    ]


@pytest.mark.parametrize(
    "as_of",
    [
        datetime(2023, 9, 4, 12),
        datetime(2023, 9, 3),
        datetime(2023, 4, 2, 23, 59, 59, 1),
    ],
)
def test_age_in_days_rounds_down(apply, as_of):
    deltas = [
        timedelta(days=days, microseconds=micros)
        for days in (-2, -1, 0, 1, 2, 400)
        for micros in (-1, 0, 1)
    ]
    ages = apply(
        lambda col: age_in_days(col, as_of),
        [*(as_of - delta for delta in deltas), None],
        "timestamp_ntz",
    )
    assert ages == [*(delta.days for delta in deltas), None]


@pytest.mark.parametrize(
    ("rate", "weights"),
    [
        (1.3, {0: 1.0, 1: 3.811495, 2: 1.046560, 13: 0.353693, -1: None, None: None}),
        (1.0, {1: None, 2: 1 / math.log(2)}),
        (0.51, {1: -1.485124}),
    ],
)
def test_recency_weight(apply, rate, weights):
    actual = apply(lambda age: recency_weight(age, rate), weights, "bigint")
    assert actual == pytest.approx(list(weights.values()), abs=1e-6)


@pytest.mark.parametrize("rate", [0.5, 0, -1, float("nan"), float("inf")])
def test_decay_config_requires_finite_rate_above_one_half(rate):
    with pytest.raises(SettingError, match="above 0.5"):
        DecayConfig(datetime(2023, 7, 1), rate)


def test_finite_number_parses_only_finite_decimals(apply):
    cases = {
        "12": 12.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "3.": 3.0,
        "1e3": 1000.0,
        "2.5E-1": 0.25,
    }
    cases |= dict.fromkeys(
        [
            None,
            "",
            "NaN",
            "Infinity",
            "1e999",
            "1,249.00",
            "two",
            "1d",
            "0x10",
            " 1",
            "1\n",
            ".",
        ]
    )
    assert apply(finite_number, cases) == list(cases.values())


def test_whole_number_parses_only_integers_in_bigint_range(apply):
    cases = {
        "12": 12,
        "12.0": 12,
        "12.": 12,
        "-7": -7,
        "+7": 7,
        "007": 7,
        ".0": 0,
        "1.2e1": 12,
        "1200e-2": 12,
    }
    cases |= {
        "0e-999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
    }
    cases |= dict.fromkeys(
        [None, "", "sku-12", "12.5", "1.25e1", "1e-999999999", "1e999999999", "1e19"]
    )
    cases |= dict.fromkeys(["9223372036854775808", "12." + "0" * 40 + "1"])
    assert apply(whole_number, cases) == list(cases.values())


def test_comparable_rounds_to_nine_significant_digits(apply):
    assert apply(comparable, [0.1 + 0.2, 1.23456789012e-20, None], "double") == [
        0.3,
        1.23456789e-20,
        None,
    ]


def items_of(apply, payloads):
    parsed = apply(lambda payload: parse_payload_items(payload, ["a", "b"]), payloads)
    return [items and [tuple(item) for item in items] for items in parsed]


def test_valid_payloads_preserve_raw_values(apply):
    cases = {
        "[]": [],
        "\n [ {} ] ": [(None, None)],
        '[{"a": 1, "b": "x"}, {"c": [1, {"a": 2}]}]': [("1", "x"), (None, None)],
        "[{'a': None, 'b': 'None Such', 'c': True, 'd': False}]": [(None, "None Such")],
        """[{'a': "it's: 1.5, None", 'b': '6" \\'True\\''}]""": [
            ("it's: 1.5, None", "6\" 'True'")
        ],
        '[{"a": "day\\\\", "b": None}]': [("day\\", None)],
        '[{"a": "\\u00e9\\n"}]': [("é\n", None)],
        '[{"a": 12.50, "b": 9007199254740993.0}]': [("12.50", "9007199254740993.0")],
        '[{"a": -0, "b": 1E3}]': [("-0", "1E3")],
        '[{"a": 1, "a": 2, "B": 3}, {"a": 1, "a": null}]': [("2", None), (None, None)],
    }
    assert items_of(apply, cases) == list(cases.values())


def test_payload_parses_to_null_unless_single_array_of_objects(apply):
    payloads = [
        None,
        "",
        "null",
        "None",
        "7",
        '"[]"',
        '{"a": 1}',
        "[1]",
        "[null]",
        "[[]]",
        '[""]',
        '[{"a": 1}, 2]',
    ]
    payloads += [
        "[",
        '[{"a": "x',
        '[{"a": 1}',
        '[{"a": 1}]]',
        '[{"a": 1}] x',
        "[{}], [{}]",
        "[{}] + [{}]",
        "[{},]",
    ]
    payloads += [
        "[{'a': 1 + 1}]",
        "[{'c': len('ab')}]",
        '[{"c": NaN}]',
        '[{"a": 01}]',
        '[{"a": 1.5.5}]',
        "[{a: 1}]",
    ]
    payloads += [
        '[{"a": "\\q"}]',
        '[{"c": "\\q"}]',
        '[{"a": "raw\nbreak"}]',
        '[{"a": Nonesuch}]',
        "[{}] // note",
    ]
    payloads += [
        '[{"a": 1}],null]} junk',
        '[{"a": 1}],[]]}',
        '[{"a": 1}],null],"x":[1',
        '[]],"lists":[[{"a": 1}]',
    ]
    assert items_of(apply, payloads) == [None] * len(payloads)
    assert apply(payload_value_kinds, payloads) == [None] * len(payloads)


def test_random_strings_round_trip_through_json_and_python_repr(apply):
    rng = random.Random(3)
    tokens = [
        "'",
        '"',
        "\\",
        "None",
        "True",
        "False",
        ": 1.5",
        ",",
        "]",
        "}",
        "$1",
        "é",
        "\n",
        " ",
        "\U0001f338",
    ]

    def make_text():
        return (
            "".join(rng.choices(tokens, k=rng.randint(0, 6)))
            if rng.random() < 0.8
            else None
        )

    orders = [
        [
            {"a": make_text(), "c": rng.choice([True, 2.5]), "b": make_text()}
            for _ in range(3)
        ]
        for _ in range(300)
    ]
    expected = [[(item["a"], item["b"]) for item in order] for order in orders]
    assert items_of(apply, map(json.dumps, orders)) == expected
    assert items_of(apply, map(repr, orders)) == expected


def test_payload_is_normalized_only_where_needed(apply):
    plain = '[{"a": "Mist, None Such", "b": 1.5}]'
    trailing_zero = '[{"a": "True Plum", "b": 1.50}]'
    assert apply(_normalize_to_json, [plain, trailing_zero]) == [
        plain,
        trailing_zero.replace("1.50", '"1.50"'),
    ]
    with_whitespace = [
        "[{'a': 1.50, 'b': None\n}]",
        "[{'a':False , 'b':\t-0}]",
        "[{'a': 1, 'c': [True ]}]",
    ]
    assert items_of(apply, with_whitespace) == [
        [("1.50", None)],
        [("false", "-0")],
        [("1", None)],
    ]


def test_large_payload_is_parsed_without_truncation(apply):
    order = [{"a": "x\\'" * 100_000, "b": None}, *[{"a": 1.5, "b": None}] * 20_000]
    (items,) = items_of(apply, [repr(order)])
    assert items == [(order[0]["a"], None), *[("1.5", None)] * 20_000]


def test_payload_values_are_classified_by_type(apply):
    payload = "[{'a': '12', 'b': -1.5, 'c': None, 'd': False, 'e': [1], 'f': {'g': 1}, ' A': 'true', '': '', 'a': 12}]"
    (entries,) = apply(payload_value_kinds, [payload])
    expected = {
        "a": "number",
        "b": "number",
        "c": "null",
        " A": "text",
        "": "text",
        **dict.fromkeys("def", "other"),
    }
    assert sorted(map(tuple, entries)) == sorted(expected.items())


def cells_of(record):
    return transform(split_csv_record(record), unquote_cell)


def test_csv_records_round_trip(apply):
    rng = random.Random(5)
    tokens = ['"', ",", "\n", "\r\n", "\\", " ", "a", "é"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(4)]
        for _ in range(300)
    ]
    rows.append(['"x,' * 100_000, ""])
    records = []
    for cells in rows:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(cells)
        records.append(buffer.getvalue().removesuffix("\r\n"))
    assert apply(cells_of, records) == [
        [cell or None for cell in cells] for cells in rows
    ]


def test_csv_record_with_malformed_quoting_parses_to_null(apply):
    records = ['a,"b', 'a,"b"c', 'a,b"c', 'a, "b"', "a\nb", '"a""']
    assert apply(cells_of, records) == [None] * len(records)


def test_fold_spelling_normalizes_case_outer_spaces_and_unicode(apply):
    assert apply(fold_spelling, [" CAFÉ  Noir ", "\tx", None]) == [
        "café  noir",
        "\tx",
        None,
    ]
