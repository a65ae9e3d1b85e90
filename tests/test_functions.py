import csv
import io
import random
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.functions.csv_text import header_names, split_fields
from fleetgauge.functions.dates import calendar_parts
from fleetgauge.functions.draws import RandomDraws
from fleetgauge.functions.formats import format_compact, format_inr, format_measure
from fleetgauge.functions.numeric import decimal_total, mean, round_even, stable_sum
from fleetgauge.plans.staging import create_small_dataframe
from tests.support import day, to_indexed_pandas


def evaluate_expression(spark, expr_fn, values, sql_type):
    df = create_small_dataframe(spark, ([value] for value in values), f"x {sql_type}")
    return [row[0] for row in df.select(expr_fn(F.col("x"))).collect()]


def test_sum_is_exact_regardless_of_partitioning(spark):
    amounts_paise = random.Random(1).choices(range(-(10**6), 10**8), k=2000)
    df = create_small_dataframe(
        spark, ([amount / 100] for amount in amounts_paise), "x double"
    )
    for num_partitions in (1, 7):
        sums = (
            df.repartition(num_partitions)
            .agg(stable_sum("x"), decimal_total("x"))
            .first()
        )
        assert tuple(sums) == (
            float(Fraction(sum(amounts_paise), 100)),
            Decimal(sum(amounts_paise)) / 100,
        )


def test_sum_is_exactly_zero_for_offsetting_or_null_values(spark):
    rows = [
        ("refund", 0.1),
        ("refund", 0.2),
        ("refund", -0.3),
        ("none", None),
        *[("equal", 1 / 3)] * 3,
    ]
    grouped = create_small_dataframe(spark, rows, "name string, x double").groupBy(
        "name"
    )
    actual = {
        name: aggregates
        for name, *aggregates in grouped.agg(stable_sum("x"), mean("x")).collect()
    }
    assert actual["refund"] == [0.0, 0.0]
    assert actual["none"] == [0.0, None]
    assert actual["equal"][1] == 1 / 3


def test_round_even_matches_numpy(spark):
    values = np.arange(-2000, 2000) / 1e5
    assert (
        evaluate_expression(
            spark, lambda x: round_even(x, 4), values.tolist(), "double"
        )
        == values.round(4).tolist()
    )


@pytest.mark.parametrize(
    "sql_type, number", [("decimal(24, 6)", Decimal), ("double", float)]
)
def test_inr_formatting_selects_unit_before_rounding_half_to_even(
    spark, sql_type, number
):
    expected_by_amount = {
        "12345000000": ("₹1234.50 Cr", "₹12345.0M"),
        "10050000": ("₹1.00 Cr", "₹10.0M"),
        "10050000.000001": ("₹1.01 Cr", "₹10.1M"),
        "9999999.99": ("₹100.0 L", "₹10.0M"),
        "999600": ("₹10.0 L", "₹1000K"),
        "135000": ("₹1.4 L", "₹135K"),
        "99999.5": ("₹100,000", "₹100K"),
        "2500": ("₹2,500", "₹2K"),
        "2.5": ("₹2", "₹0K"),
        "-0.4": ("₹0", "₹0K"),
        "-1234567.5": ("₹-1,234,568", "₹-1235K"),
    }
    actual = evaluate_expression(
        spark,
        lambda x: F.struct(format_inr(x), format_compact(x)),
        map(number, expected_by_amount),
        sql_type,
    )
    assert list(map(tuple, actual)) == list(expected_by_amount.values())


def test_format_measure_rounds_and_appends_unit(spark):
    values = [Decimal(text) for text in ("1234566.5", "10.895", "10.905", "-0.004")]
    rounded_values = [
        abs(value).quantize(Decimal("0.01"), ROUND_HALF_EVEN) for value in values
    ]
    formatted_liters = evaluate_expression(
        spark, lambda x: format_measure(x, "L"), [*values, None], "decimal(24, 6)"
    )
    assert formatted_liters == ["1,234,566 L", "11 L", "11 L", "0 L", None]
    assert evaluate_expression(
        spark, lambda x: format_measure(x, "KMPL", 2), values, "decimal(24, 6)"
    ) == [f"{value} KMPL" for value in rounded_values]


def test_weeks_start_on_monday(spark):
    monday = day("2024-01-01")
    sunday = day("2024-12-29")
    parts = evaluate_expression(
        spark, lambda x: F.array(*calendar_parts(x).values()), [monday, sunday], "date"
    )
    assert parts == [[1, 0, 1], [12, 6, 4]]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é\U0001f69a'), min_size=1), min_size=10, max_size=40
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    lines = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
        lines += buffer.getvalue().split("\n")[:-1]
    assert evaluate_expression(spark, split_fields, lines, "string") == records * 2


def test_null_empty_or_malformed_headers_yield_no_column_names(spark):
    headers = [None, "", "\ufeff", 'a,"b', '\ufeff"a", b,']
    assert evaluate_expression(spark, header_names, headers, "string") == [
        [],
        [],
        [],
        [],
        ["a", " b", ""],
    ]


def test_random_draws_match_distributions_and_are_independent(spark):
    draws = RandomDraws("id")
    samples = to_indexed_pandas(
        spark.range(40_000).select(
            draws.uniform("a", 2, 6).alias("a"),
            draws.normal("b", 10, 3).alias("b"),
            RandomDraws("id", seed=43).uniform("a", 2, 6).alias("reseeded"),
            draws.choice("c", {"x": 0.7, "y": 0.1, "z": 0.2}).alias("c"),
        )
    )
    assert samples.a.between(2, 6).all()
    assert [samples.a.mean(), samples.b.mean(), samples.b.std()] == pytest.approx(
        [4, 10, 3], rel=0.01
    )
    assert samples.c.value_counts(normalize=True).to_dict() == pytest.approx(
        {"x": 0.7, "y": 0.1, "z": 0.2}, abs=0.01
    )
    assert samples.drop(columns="c").corr().to_numpy() == pytest.approx(
        np.eye(3), abs=0.02
    )
