import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from conferente.functions import classification, dates, identifiers, money, text
from conferente.runtime.frames import literal_frame


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column function on a list of values of one data type."""

    def apply(column_fn, values, data_type="double"):
        df = literal_frame(spark, ([value] for value in values), f"x {data_type}")
        return [row[0] for row in df.select(column_fn(col("x"))).collect()]

    return apply


def test_rounds_binary_value_half_away_from_zero(evaluate):
    values = [1.005, 0.125, -0.125, 2.675, 0.004999999999999999]
    assert evaluate(money.round2, values) == [1.0, 0.13, -0.13, 2.68, 0]
    unchanged = [1e20, -1e300, math.inf, None]
    assert evaluate(money.round2, unchanged) == unchanged
    assert evaluate(money.round1, [0.25, 33.349]) == [0.3, 33.3]
    assert math.isnan(evaluate(money.round2, [math.nan])[0])
    assert math.copysign(1, evaluate(money.round2, [-0.001])[0]) == 1


def test_rounding_is_exact_around_midpoints(evaluate):
    midpoints = [2**power + offset for power in range(54) for offset in (0.5, -0.5)]
    midpoints += [-mid for mid in midpoints]
    values = [
        math.nextafter(mid, toward) for mid in midpoints for toward in (0, mid, 2 * mid)
    ]
    expected = [
        float(Decimal(value).to_integral_value(ROUND_HALF_UP)) for value in values
    ]
    assert evaluate(money.round_half_away, values) == expected


def test_sum_money_preserves_cent_precision_with_large_amounts(evaluate):
    amounts = [80_000_000_000_000.0] + [0.01] * 1000 + [-80_000_000_000_000.0]
    assert evaluate(money.sum_money, amounts) == [10.0]


def test_sum_money_rounds_once_and_distinguishes_null_from_zero(evaluate):
    assert evaluate(money.sum_money, [0.004, 0.004, None]) == [0.01]
    assert evaluate(money.sum_money, [None]) == [None]
    assert evaluate(money.sum_money_or_zero, [None]) == [0.0]


def test_amount_text_formats_shortest_decimal_without_exponent(evaluate):
    rng = Random(1)
    values = [
        420.0,
        -407.5,
        0.01,
        1e7,
        12345678.9,
        -1.5e-7,
        2e23,
        2.82879384806159e17,
        1e300,
    ]
    values += [
        round(rng.uniform(-1, 1) * 10**exponent, 2) or 1.0 for exponent in range(16)
    ] * 3
    formatted = [format(Decimal(repr(value)), "f") for value in values]
    assert evaluate(money.amount_text, values) == [
        t if "." in t else f"{t}.0" for t in formatted
    ]
    assert evaluate(money.amount_text, [0.0, -0.0, None]) == ["0.0", "0.0", None]


def test_issue_day_ignores_time_and_offset(evaluate):
    valid = ["2024-01-31T22:30:00-03:00", "2024-01-31", "2024-01-319"]
    invalid = ["2023-02-29", "2024-1-31", "31/01/2024", " 2024-01-31", "2024", "", None]
    days = evaluate(dates.issue_day, valid + invalid, "string")
    assert days == [date(2024, 1, 31)] * 3 + [None] * 7
    assert (
        evaluate(dates.issue_month, valid + invalid, "string")
        == ["2024-01"] * 3 + [None] * 7
    )


def test_utc_date_ignores_session_time_zone(evaluate, settings):
    settings({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    timestamps = [
        datetime(2025, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    assert evaluate(dates.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_maps_cfop_and_ncm_codes_to_labels(evaluate):
    codes = ["5101", "7101", "9", "", None]
    assert evaluate(classification.operation_category, codes, "string") == [
        "Saída Estadual",
        "Saída Exterior",
        *["CFOP Desconhecido"] * 3,
    ]
    assert evaluate(classification.operation_description, codes, "string") == [
        "Venda de Produção Própria",
        *(f"Operação não mapeada: {code}" for code in codes[1:4]),
        None,
    ]
    labels = evaluate(classification.goods_category, ["39000000", "2", None], "string")
    assert labels == ["Plásticos", "Outros (NCM 2)", None]


def test_is_digits_accepts_only_ascii_digits(evaluate):
    values = ["12", "12\n", " 12", "١٢", "123", ""]
    assert (
        evaluate(lambda x: identifiers.is_digits(x, 2), values, "string")
        == [True] + [False] * 5
    )


def test_validates_check_digits(evaluate):
    # Weighted sums 2, 11 and 12: the remainders 2, 0 and 1 give the check digits 9, 0 and 0.
    values = ["019", "018", "140", "060", "061"]
    is_valid = evaluate(
        lambda _: identifiers.has_valid_check_digit("x", 3), values, "string"
    )
    assert is_valid == [True, False, True, True, False]


def test_fold_normalizes_case_accents_and_whitespace(evaluate):
    variants = ["Peça 2ª Água", " PECA  2A\n\tAGUA ", "peça 2a água"]
    assert evaluate(text.fold, variants, "string") == ["PECA 2A AGUA"] * 3
