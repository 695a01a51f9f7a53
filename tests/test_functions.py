from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit

from meterworks.functions import calendar, stats
from meterworks.functions.display import format_quantity
from meterworks.functions.energy import (
    KWH_DECIMAL_TYPE,
    heating_degree_days,
    valid_kwh_text,
)
from meterworks.runtime import create_small_dataframe
from tests.helpers import settings

X, Y = "x", "y"


def evaluate_expression(spark, expression, values, data_type):
    """Evaluate the expression with the values as column x and map each value to its result."""
    return dict(
        create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
        .select(X, expression)
        .collect()
    )


def test_raw_kwh_is_rounded_from_exact_decimal_text(spark):
    expected = {
        "12.50": "12.50",
        "  +7  ": "7",
        "1.005": "1.01",
        "1.00499999999999999999999": "1.00",
        "0.226E1": "2.26",
        "5.": "5",
        ".5": "0.5",
        "-0.00": "0",
        "0e999": "0",
        "1e-999999999": "0",
        "000000000000001.5": "1.5",
        "999999999999.9999999999999999999": "1e12",
    }
    actual = evaluate_expression(
        spark, valid_kwh_text(X).cast(KWH_DECIMAL_TYPE), expected, "string"
    )
    assert actual == {text: Decimal(number) for text, number in expected.items()}


def test_malformed_or_out_of_range_kwh_is_null(spark):
    # Synthetic malformed values.
    texts = [
        None,
        "",
        " ",
        ".",
        "-1",
        "-1e-400",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "1,5",
        "4\n",
        "\t4",
        "٤",
    ]
    texts += ["1e12", "1e999", "1000000000000.0"]
    assert evaluate_expression(
        spark, valid_kwh_text(X), texts, "string"
    ) == dict.fromkeys(texts)


def test_degree_days_round_half_even_and_are_zero_for_null_temperature(spark):
    expected = {
        "5.20": "11.8",
        "5.25": "11.8",
        "5.35": "11.6",
        "17.00": "0",
        "21.00": "0",
        "-3.00": "20",
        None: "0",
    }
    temperatures = [text and Decimal(text) for text in expected]
    actual = evaluate_expression(
        spark, heating_degree_days(col(X)), temperatures, "decimal(6,2)"
    )
    assert [actual[temperature] for temperature in temperatures] == [
        Decimal(hdd) for hdd in expected.values()
    ]


def test_seasons_start_in_december(spark):
    season_by_date = evaluate_expression(
        spark,
        calendar.season(X),
        [date(2025, month, 1) for month in range(1, 13)],
        "date",
    )
    assert (
        "".join(
            season_by_date[month_start][0] for month_start in sorted(season_by_date)
        )
        == "HHPPPEEEAAAH"
    )


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    dst_gap_ts = datetime(2025, 3, 30, 2, 45)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        assert (
            evaluate_expression(
                spark, calendar.hour_start(col(X)), [dst_gap_ts], "timestamp_ntz"
            )[dst_gap_ts].hour
            == 2
        )
        assert (
            evaluate_expression(
                spark, calendar.fraction_of_hour(col(X)), [dst_gap_ts], "timestamp_ntz"
            )[dst_gap_ts]
            == 0.75
        )


def test_mean_of_constant_values_is_independent_of_row_count(spark):
    df = create_small_dataframe(
        spark,
        [(n, Decimal("0.1")) for n in range(1, 30) for _ in range(n)],
        "n int, x decimal(4,1)",
    )
    assert {row[1] for row in df.groupBy("n").agg(stats.mean(X)).collect()} == {0.1}


def test_correlation_is_null_for_constant_series(spark):
    df = spark.range(0, 100, numPartitions=7).select(
        col("id").alias(X), lit(0.1).alias(Y)
    )
    x, y = col(X), col(Y)
    assert tuple(
        df.agg(
            stats.correlation(y, x),
            stats.regression_slope(y, x),
            stats.regression_slope(x, y),
        ).first()
    ) == (None, 0, None)


def test_format_quantity_includes_sign_thousands_separator_and_unit(spark):
    expected = {1234567.84: "+1 234 567.8 GWh", -0.26: "-0.3 GWh", None: "n/a"}
    assert (
        evaluate_expression(
            spark,
            format_quantity(col(X), " GWh", decimals=1, signed=True),
            expected,
            "double",
        )
        == expected
    )
