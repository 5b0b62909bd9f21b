"""Edge case tests for column expressions."""

from datetime import timedelta
from itertools import product

from pyspark.sql import functions as F

from gridloom.functions.parsing import parse_instant, parse_number
from gridloom.functions.times import EPOCH, epoch_micros, hour_start
from gridloom.functions.weather import (
    BAND_MEASURES,
    WEATHER_BANDS,
    matching_bands_mask,
    lowest_band,
)
from gridloom.sources.literals import literal_table
from tests.support.rows import at
from tests.support.tables import records


def evaluate_column_function(spark, column_fn, data_type, input_values):
    """Apply a column function and return a mapping from each input value to its result."""
    input_df = literal_table(
        spark, f"argument {data_type}", [(value,) for value in input_values]
    )
    result_df = input_df.withColumn("result", column_fn(F.col("argument")))
    return {row["argument"]: row["result"] for row in records(result_df)}


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"7": 7.0, "-.5": -0.5, "+1.": 1.0, "2E-1": 0.2}
    invalid_cases = dict.fromkeys(
        [None, "", ".", "1e", "1-2", "1d", "0x1p3", "NaN", "inf", "1e999", "N/A"]
    )
    expected = valid_cases | invalid_cases
    assert evaluate_column_function(spark, parse_number, "string", expected) == expected


def test_parse_instant_normalizes_to_utc(spark):
    expected = {
        "2024-03-10T02:30": at("2024-03-10 02:30"),
        "2024-03-10T02:30Z": at("2024-03-10 02:30"),
        "2024-01-01 00:00:01.5-02:30": at("2024-01-01 02:30:01.5"),
        "2024-01-01T00:00+01:00": at("2023-12-31 23:00"),
        **dict.fromkeys(
            [
                None,
                "",
                "2024-01-01",
                "2024-02-30T00:00",
                "2024-01-01T24:00",
                "soon+01:00",
            ]
        ),
    }
    assert (
        evaluate_column_function(spark, parse_instant, "string", expected) == expected
    )


def test_timestamp_arithmetic_is_exact_in_dst_gaps_and_before_epoch(spark):
    timestamps = [
        at("2024-03-10 02:59:59.999999"),
        at("1969-12-31 23:59:58.000001"),
        at("1900-01-01 00:30"),
    ]
    assert evaluate_column_function(
        spark, epoch_micros, "timestamp_ntz", timestamps
    ) == {ts: (ts - EPOCH) // timedelta(microseconds=1) for ts in timestamps}
    assert evaluate_column_function(spark, hour_start, "timestamp_ntz", timestamps) == {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }


def test_weather_bands_match_at_all_boundary_values(spark):
    boundaries = [
        {
            -99.0,
            *(
                float(bound)
                for ranges in WEATHER_BANDS.values()
                for bound in ranges[measure_index]
            ),
        }
        for measure_index in range(len(BAND_MEASURES))
    ]
    weather_df = literal_table(
        spark,
        ", ".join(f"{name} double" for name in BAND_MEASURES),
        product(*boundaries),
    )
    result_df = weather_df.withColumns(
        {
            "lowest": lowest_band(matching_bands_mask()),
            "count": F.bit_count(matching_bands_mask()),
        }
    )
    for row in records(result_df):
        matching_bands = [
            key
            for key, ranges in WEATHER_BANDS.items()
            if all(
                low <= row[name] <= high
                for name, (low, high) in zip(BAND_MEASURES, ranges)
            )
        ]
        assert (row["lowest"], row["count"]) == (
            min(matching_bands, default=1),
            len(matching_bands),
        )
