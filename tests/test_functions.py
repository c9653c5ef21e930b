import random
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from fieldgrade.functions import bands, clock, labels, numbers, points, text
from tests.samples import table


@pytest.fixture
def evaluate(spark):
    def evaluate(schema, rows, expression):
        df = table(
            spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
        )
        return [
            row[0] for row in df.select(expression(*map(col, df.columns))).collect()
        ]

    return evaluate


@pytest.fixture
def check(evaluate):
    def assert_cases(schema, expression, cases):
        assert dict(zip(cases, evaluate(schema, cases, expression))) == cases

    return assert_cases


@pytest.mark.parametrize("digits", [0, 1, 3])
def test_round_half_even_matches_numpy(evaluate, digits):
    values = [n * 0.0125 for n in range(-400, 400)] + [0.25, 0.8500000000000001, 2.0125]
    rounded = evaluate("x double", values, lambda x: numbers.round_half_even(x, digits))
    assert rounded == np.round(values, digits).tolist()
    assert "-0.0" not in map(str, rounded)


def test_exact_division_rounds_halves_to_even_beyond_float_precision(evaluate):
    pairs = [(n, d) for n in range(-13, 14) for d in (1, 2, 4, 5)]
    pairs += [(5 * 10**17 + offset, 2 * 10**17) for offset in (-1, 0, 1)]
    quotients = evaluate(
        "n bigint, d bigint",
        [*pairs, (1, 0)],
        lambda n, d: numbers.divide_half_even(
            numbers.to_exact_decimal(n), numbers.to_exact_decimal(d)
        ),
    )
    assert quotients == [*(round(Fraction(n, d)) for n, d in pairs), None]


def test_ratios_are_null_instead_of_infinite(check):
    check(
        "a double, b double",
        numbers.ratio,
        {(900, 400): 2.2, (900, 0): None, (None, 1): None},
    )
    check(
        "x double",
        numbers.finite_or_null,
        {np.inf: None, -np.inf: None, np.nan: None, 1.5: 1.5},
    )


def test_parse_as_accepts_only_plain_decimal_notation(check):
    invalid_cases = dict.fromkeys(
        ["1,200", "+1", " 1", "1\n", "1.", ".5", "1e3", "NaN", "١", "", None]
    )
    int_cases = {
        "1.0": 1,
        "-007": -7,
        "2.5": None,
        "2147483647": 2**31 - 1,
        "2147483648": None,
    }
    check(
        "x string", lambda x: numbers.parse_as(x, "int"), {**invalid_cases, **int_cases}
    )
    double_cases = {"2.5": 2.5, "-3": -3.0, "9" * 400: None}
    check(
        "x string",
        lambda x: numbers.parse_as(x, "double"),
        {**invalid_cases, **double_cases},
    )


def test_normalize_title_matches_python_on_unicode_text(evaluate):
    rng = random.Random(1)
    alphabet = "abzABZ éÉßǆжЖưƯ漢'-3.\t\n\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}🌾"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]
    texts += ["o'neil mARY-jane 3rd", "Already Tidy 12", "AB", "A1b", "word " * 20_000]
    normalized = evaluate("x string", [*texts, None], text.normalize_title)
    assert normalized == [*(" ".join(raw.title().split()) for raw in texts), ""]


def test_combine_location_always_includes_separator(check):
    check(
        "a string, b string",
        text.combine_location,
        {("A", "B"): "A, B", (None, ""): ", "},
    )


def test_number_label_avoids_scientific_notation(check):
    cases = {12345678.0: "12345678.0", -0.0: "0.0", 0.000093: "0.000093", None: "N/A"}
    check("x double", labels.number_label, cases)
    check(
        "x double",
        lambda x: labels.number_label(x, 0),
        {2.0: "2", 2.5: "2", 3e9: "3000000000"},
    )


def test_timestamp_parsing_requires_valid_datetime_in_expected_format(check):
    valid_cases = {
        "Mar 5, 2022 1:02:03 PM": datetime(2022, 3, 5, 13, 2, 3),
        "mAR 05, 2022 12:00:00 am": datetime(2022, 3, 5),
        "Nov 4, 2018 12:30:00 AM": datetime(2018, 11, 4, 0, 30),
        "Dec 31, 1969 11:59:59 PM": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid_inputs = [
        "Feb 30, 2022 1:02:03 PM",
        "Mar 5, 2022 13:02:03 PM",
        "Mar 5, 2022 0:02:03 AM",
        "March 5, 2022 1:02:03 PM",
        "Mar 5, 2022 1:02:03 PM\n",
        "2022-03-05 13:02:03",
        None,
    ]
    cases = {**valid_cases, **dict.fromkeys(invalid_inputs)}
    check(
        "x string",
        lambda x: clock.epoch_to_timestamp(clock.parse_epoch_seconds(x)),
        cases,
    )
    date_cases = {
        raw: timestamp and timestamp.strftime("%d/%m/%Y")
        for raw, timestamp in cases.items()
    }
    check("x string", clock.interview_date, date_cases)


def test_formatted_durations_wrap_at_24_hours(check):
    check(
        "x double",
        clock.seconds_to_clock,
        {90061.9: "01:01:01", -0.5: "23:59:59", None: None},
    )


def test_reporting_date_rolls_over_at_5pm_utc(check):
    cases = {
        datetime(2025, 1, 14, 16, 59): date(2025, 1, 14),
        datetime(2025, 1, 14, 17): date(2025, 1, 15),
    }
    check("x timestamp_ntz", clock.local_date, cases)
    assert {timestamp: clock.run_date(timestamp) for timestamp in cases} == cases
    assert (
        clock.run_date(
            datetime(2025, 1, 14, 12, tzinfo=timezone(-timedelta(hours=5)))
        ).day
        == 15
    )


def test_only_yes_answers_score_points(check):
    check("x int", points.score_yes, {1: 100, 0: 0, 99: 0, None: 0})


def test_codes_match_in_listed_order_as_substrings_or_tokens(check):
    points_by_code = {2: 100, 3: 80}
    check(
        "x string",
        lambda x: points.score_first_match(x, points_by_code),
        {"3 12": 100, "1": 0, None: 0},
    )
    token_cases = {"3 12": 80, "3  2": 100, "23": 0}
    check(
        "x string",
        lambda x: points.score_first_match(x, points_by_code, whole_tokens=True),
        token_cases,
    )


def test_band_and_band_thirds_differ_near_thresholds(check):
    check(
        "x double",
        lambda x: bands.band(x, (33, 66), "LMH"),
        {33: "L", 33.3: "M", 66.6: "H", None: None},
    )
    check(
        "x double",
        lambda x: bands.band_thirds(x, "LMH"),
        {33.3: "L", 66.6: "M", 66.7: "H", None: None},
    )
