"""Reader for statistical cubes in JSON-stat.

A cube lists its dimensions in ``id`` and their lengths in ``size``. Each key of its sparse ``value``
object is either a cell's row-major index or its colon-separated category codes. Cells are decoded
before the cube's row is exploded, so looking up their codes needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.parsing import evaluate_once, parse_json, parse_number
from gridloom.sources.inputs import repartition_for_parsing

CUBE_SCHEMA = """
    id array<string>,
    size array<bigint>,
    value map<string, string>,
    status map<string, string>,
    dimension map<string, struct<
        category: struct<index: map<string, bigint>, label: map<string, string>>
    >>
"""
GEO = "geo"
TIME = "time"


def entry_count(body: Column) -> Column:
    """Count the entries in a body's ``value`` object; null if it is missing or the JSON is invalid."""
    return F.array_size(
        F.map_keys(parse_json(body, "value map<string, string>")["value"])
    )


def read_cells(cubes: DataFrame) -> DataFrame:
    """Return one row per value entry of each valid cube, keeping all input columns except ``body``.

    ``cell_index`` is set when the key is an in-range index, and ``coordinates`` then lists the cell's
    (name, code) in every dimension. ``geo`` and ``time_period`` are resolved for both key formats,
    and are null if the key doesn't identify them.
    """
    passthrough_columns = [name for name in cubes.columns if name != "body"]
    geo = F.col("cube.dimension")[GEO]["category"]
    time = F.col("cube.dimension")[TIME]["category"]

    def parse_entry(entry: Column) -> Column:
        key = entry["key"]
        position = F.when(key.rlike(r"\A\d+\z"), key.try_cast("long"))
        return F.struct(
            key.alias("cell_key"),
            F.when(position < F.col("cell_count"), position).alias("cell_index"),
            parse_number(entry["value"]["text"]).alias("value"),
            entry["value"]["status"].alias("status"),
        )

    def add_coordinates(cell: Column) -> Column:
        coordinates = _decode_coordinates(cell["cell_index"], F.col("axes"))
        return cell.withField(
            "coordinates", F.when(cell["cell_index"].isNotNull(), coordinates)
        )

    def add_dimension_codes(cell: Column) -> Column:
        return cell.withField(
            "geo", _dimension_code(cell, GEO, geo["index"])
        ).withField("time_period", _dimension_code(cell, TIME, time["index"]))

    def add_geo_label(cell: Column) -> Column:
        return cell.withField("geo_label", F.try_element_at(geo["label"], cell["geo"]))

    cells = _extract_entries(F.col("cube"))
    for step in (parse_entry, add_coordinates, add_dimension_codes, add_geo_label):
        cells = F.transform(cells, step)
    return (
        repartition_for_parsing(cubes, "cube_id")
        .withColumn("cube", evaluate_once(parse_json(F.col("body"), CUBE_SCHEMA)))
        .withColumns(
            {
                "axes": _extract_axes(F.col("cube")),
                "cell_count": _product(F.col("cube.size")),
            }
        )
        .select(*passthrough_columns, F.inline(cells))
    )


def _product(lengths: Column) -> Column:
    return F.aggregate(
        lengths, F.lit(1).cast("long"), lambda acc, length: F.try_multiply(acc, length)
    )


def _extract_axes(cube: Column) -> Column:
    """Return each dimension's name, length, row-major stride, category codes and code positions."""

    def build_axis(name: Column, axis_index: Column) -> Column:
        category_index = F.try_element_at(cube["dimension"], name)["category"]["index"]
        return F.struct(
            name.alias("name"),
            F.get(cube["size"], axis_index).alias("length"),
            _product(F.slice(cube["size"], axis_index + 2, F.size(cube["id"]))).alias(
                "stride"
            ),
            F.map_keys(category_index).alias("codes"),
            F.map_values(category_index).alias("positions"),
        )

    return F.transform(cube["id"], build_axis)


def _extract_entries(cube: Column) -> Column:
    """Return the value entries with their statuses. Zipping the maps avoids a lookup per cell."""
    values = F.transform_values(
        cube["value"], lambda _, text: F.struct(text.alias("text"))
    )
    statuses = F.coalesce(cube["status"], F.create_map().cast("map<string, string>"))
    zipped = F.map_zip_with(
        values, statuses, lambda _, value, status: value.withField("status", status)
    )
    return F.filter(F.map_entries(zipped), lambda entry: entry["value"].isNotNull())


def _decode_coordinates(cell_index: Column, axes: Column) -> Column:
    def decode_coordinate(axis: Column) -> Column:
        position = F.call_function("div", cell_index, axis["stride"]) % axis["length"]
        ordinal = F.array_position(axis["positions"], position).cast("int")
        return F.struct(
            axis["name"].alias("name"), F.get(axis["codes"], ordinal - 1).alias("code")
        )

    return F.transform(axes, decode_coordinate)


def _dimension_code(cell: Column, dimension: str, category_index: Column) -> Column:
    """Resolve a cell's dimension code by position, or as the first key part found in the category index."""
    by_position = F.filter(cell["coordinates"], lambda axis: axis["name"] == dimension)[
        "code"
    ]
    key_parts = F.split(cell["cell_key"], ":")
    by_code = F.filter(
        key_parts, lambda part: F.array_contains(F.map_keys(category_index), part)
    )
    return F.get(
        F.when(cell["cell_key"].rlike(r"\A\d+\z"), by_position).otherwise(by_code), 0
    )
