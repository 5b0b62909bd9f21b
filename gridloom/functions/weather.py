"""Weather conditions, degree days, radiation and weather bands."""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.values import first_match, sum_of

DEGREE_DAY_BASE = 18.0
TEMPERATURE_LIMIT = 80.0
STANDARD_PRESSURE = 1013.25

# Weather bands by key: an inclusive range for each of BAND_MEASURES, in that order.
BAND_MEASURES = ("temperature_avg", "humidity", "precipitation", "wind_speed")
WEATHER_BANDS = {
    1: ((-50, 0), (0, 30), (0, 0.1), (0, 5)),
    2: ((0, 10), (0, 30), (0, 0.1), (5, 15)),
    3: ((0, 10), (30, 70), (0.1, 2), (5, 15)),
    4: ((0, 10), (70, 100), (2, 10), (15, 30)),
    5: ((10, 20), (0, 30), (0, 0.1), (0, 5)),
    6: ((10, 20), (30, 70), (0.1, 2), (5, 15)),
    7: ((10, 20), (70, 100), (2, 10), (15, 30)),
    8: ((20, 30), (0, 30), (0, 0.1), (0, 5)),
    9: ((20, 30), (30, 70), (0.1, 2), (5, 15)),
    10: ((20, 30), (70, 100), (2, 10), (15, 30)),
    11: ((30, 50), (0, 30), (0, 0.1), (0, 5)),
    12: ((30, 50), (30, 70), (0.1, 2), (5, 15)),
    13: ((30, 50), (70, 100), (10, 100), (30, 100)),
}
DEFAULT_BAND = 1
# For each of BAND_MEASURES, the label column and the Polish names of its ranges from lowest to highest.
BAND_LABELS = {
    "temperature_category": (
        "Bardzo zimno",
        "Zimno",
        "Umiarkowanie",
        "Ciepło",
        "Gorąco",
    ),
    "humidity_category": ("Sucho", "Wilgotno", "Bardzo wilgotno"),
    "precipitation_category": ("Brak", "Słabe", "Umiarkowane", "Silne"),
    "wind_category": ("Spokojnie", "Lekki wiatr", "Umiarkowany wiatr", "Silny wiatr"),
}


def weather_condition() -> Column:
    """Classify hourly weather by precipitation, wind speed and cloud cover, in order of precedence."""
    is_wet = F.col("precipitation") > 5
    cloud_cover = F.col("cloud_cover")
    return first_match(
        [
            (is_wet & (F.col("temperature_avg") < 0), "Snow"),
            (is_wet, "Rain"),
            (F.col("wind_speed") > 50, "Windy"),
            (cloud_cover < 20, "Clear"),
            (cloud_cover < 50, "Partly Cloudy"),
            (cloud_cover < 80, "Cloudy"),
        ],
        "Overcast",
    )


def estimated_radiation(cloud_cover: Column) -> Column:
    """Estimate solar radiation in W/m² from cloud cover: 1000 when clear, 0 when fully overcast."""
    return (100 - cloud_cover) * 10


def heating_degrees(temperature: Column) -> Column:
    return F.when(temperature > DEGREE_DAY_BASE, 0.0).otherwise(
        DEGREE_DAY_BASE - temperature
    )


def cooling_degrees(temperature: Column) -> Column:
    return F.when(temperature < DEGREE_DAY_BASE, 0.0).otherwise(
        temperature - DEGREE_DAY_BASE
    )


def degree_days(mean_temperature: Column) -> dict[str, Column]:
    """Return heating and cooling degree days for a daily mean temperature; null if it is missing."""
    return {
        "heating_degree_days": heating_degrees(mean_temperature),
        "cooling_degree_days": cooling_degrees(mean_temperature),
    }


def is_extreme_temperature(temperature: Column) -> Column:
    return F.abs(temperature) > TEMPERATURE_LIMIT


def nullify_extreme_temperature(temperature: Column) -> Column:
    """Replace physically implausible temperatures with null."""
    return F.when(~is_extreme_temperature(temperature), temperature)


def band_labels(key: int) -> list[str]:
    """Return the labels for a band's four ranges."""
    scales = (sorted(set(ranges)) for ranges in zip(*WEATHER_BANDS.values()))
    return [
        labels[scale.index(bounds)]
        for labels, scale, bounds in zip(
            BAND_LABELS.values(), scales, WEATHER_BANDS[key]
        )
    ]


def matching_bands_mask() -> Column:
    """Return a bitmask of the bands that match a row's measures, where band n is ``1 << (n - 1)``.

    The set of bands is small and fixed, so the range lookup needs no join. Most ranges are shared
    between bands, and each distinct range is evaluated once.
    """

    def build_measure_mask(index: int, measure: str) -> Column:
        mask_by_range: Counter[tuple[float, float]] = Counter()
        for key, ranges in WEATHER_BANDS.items():
            mask_by_range[ranges[index]] += 1 << (key - 1)
        in_range = F.col(measure).between
        return sum_of(
            F.when(in_range(*bounds), mask).otherwise(0)
            for bounds, mask in mask_by_range.items()
        )

    masks = (
        build_measure_mask(index, measure)
        for index, measure in enumerate(BAND_MEASURES)
    )
    return reduce(lambda left, right: left.bitwiseAND(right), masks)


def lowest_band(mask: Column) -> Column:
    """Return the lowest key in :func:`matching_bands_mask` (band bounds overlap), or the default if none."""
    return F.when(mask == 0, DEFAULT_BAND).otherwise(
        F.bit_count(mask.bitwiseXOR(mask - 1))
    )
