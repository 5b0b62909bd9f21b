"""Tests for indicator profile integration and CSV/JSON exports."""

import csv
import json
from pathlib import Path

import pytest

from gridloom.plans.indicators.coverage import QUALITY_SUMMARY, profile_quality_summary
from gridloom.plans.indicators.export import INDICATOR_EXPORT, indicator_csv_export
from gridloom.plans.indicators.profiles import PROFILE_EXPORT, indicator_integration
from tests.support import rows
from tests.support.tables import assert_same_rows, records, values


def read_csv_rows(directory):
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            yield from csv.DictReader(csv_file)


def test_published_2020_indicators_produce_expected_profiles(spark, inputs):
    published_values = {
        ("population", "2020"): (10_693_939, 37_958_138),
        ("gdp_per_capita", "2020"): (20_980, 14_310),
        ("electricity_prices", "2020-S1"): (0.1321, 0.0926),
        ("electricity_prices", "2020-S2"): (0.1283, 0.0953),
        ("energy_intensity", "2020"): (4.66, 4.81),
        ("unemployment_rate", "2020"): (2.6, 3.2),
        ("poverty_by_degree_of_urbanization", "2020"): (13.1, 14.0),
        ("service_sector", "2020"): (95.4, None),
        ("industry_sector", "2020"): (93.6, 87.1),
        ("household_size", "2020"): (2.2, 2.6),
        ("energy_poverty", "2020"): (2.2, 3.2),
        # Synthetic value: only the presence of this indicator matters.
        ("heating_systems", "2020"): (1.0, None),
    }
    indicator_rows = [
        (*key, value, country)
        for key, country_values in published_values.items()
        for country, value in zip(("CZ", "PL"), country_values)
    ]
    inputs.write(
        indicator_values=[
            rows.indicator(value_id, *fields, country_code=country)
            for value_id, (*fields, country) in enumerate(indicator_rows)
        ],
        bidding_zones=[rows.zone("10YCZ", "CZ", heating_type="District Heating")],
    )
    profiles_df = indicator_integration(spark, inputs.path)
    derived_cols = (
        "electricity_price_avg",
        "primary_heating_type",
        "data_quality_score",
    )
    assert values(profiles_df, "country_code", *derived_cols) == [
        ("CZ", pytest.approx(0.1302), "District Heating", 11),
        ("PL", pytest.approx(0.09395), None, 9),
    ]


def test_profile_export_is_sorted_by_country_and_year(spark, odd, warehouse):
    profiles_df = indicator_integration(spark, odd.path, warehouse)
    (export_dir,) = warehouse.locations(PROFILE_EXPORT)
    exported_keys = [
        (row["country_code"], int(row["data_year"]))
        for row in read_csv_rows(export_dir)
    ]
    assert exported_keys == values(profiles_df, "country_code", "data_year")


def test_csv_export_partitions_by_dataset_and_overwrites_on_rerun(
    spark, odd, warehouse
):
    indicator_csv_export(spark, odd.path, warehouse)
    source_rows = odd.rows("indicator_values")
    exported_rows = records(indicator_csv_export(spark, odd.path, warehouse))
    assert sorted(exported_rows, key=lambda row: row["value_id"]) == source_rows
    dataset_by_id = {str(row["value_id"]): row["dataset_name"] for row in source_rows}
    partition_datasets = [
        {dataset_by_id[row["value_id"]] for row in read_csv_rows(partition_dir)}
        for partition_dir in warehouse.locations(INDICATOR_EXPORT)
    ]
    assert sorted((name for (name,) in partition_datasets), key=repr) == sorted(
        set(dataset_by_id.values()), key=repr
    )


def test_null_and_empty_dataset_names_export_to_separate_partitions(
    spark, inputs, warehouse
):
    names = [None, "", "_", "__HIVE_DEFAULT_PARTITION__"]
    inputs.add(
        "indicator_values",
        [rows.indicator(i, name, "2020", 1.0) for i, name in enumerate(names)],
    )
    assert (
        values(indicator_csv_export(spark, inputs.path, warehouse), "dataset_name")
        == names
    )
    assert len(warehouse.locations(INDICATOR_EXPORT)) == 4


def test_quality_summary_is_written_as_json(spark, odd, warehouse):
    profile_quality_summary(spark, odd.path, warehouse)
    (export_dir,) = warehouse.locations(QUALITY_SUMMARY)
    exported_rows = [
        json.loads(line)
        for path in Path(export_dir).glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert_same_rows(exported_rows, odd.expected("profile_quality_summary"))
