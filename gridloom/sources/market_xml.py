"""Reader for XML market documents with nested time series, periods and points."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.parsing import evaluate_once, parse_instant, parse_number
from gridloom.functions.times import timestamp_literal, minutes_between
from gridloom.functions.values import first_match, or_else
from gridloom.sources.inputs import repartition_for_parsing

# Read every leaf as a string, so an unparseable value drops only its point, not the whole document.
DOCUMENT_SCHEMA = """
    TimeSeries array<struct<
        `outBiddingZone_Domain.mRID`: string,
        `in_Domain.mRID`: string,
        MktPSRType: struct<psrType: string>,
        Period: array<struct<
            timeInterval: struct<start: string>,
            resolution: string,
            Point: array<struct<position: string, quantity: string, `price.amount`: string>>
        >>
    >>,
    Reason array<struct<code: string, text: string>>,
    _corrupt_record string
"""
DOCUMENT_COLUMNS = ("doc_id", "zone_code", "data_type", "fetched_at")
ACKNOWLEDGEMENT_ROOT = "Acknowledgement_MarketDocument"
DEFAULT_RESOLUTION_MINUTES = 60

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreNamespace": "true",
    "excludeAttribute": "true",
}

# A well-formed document has one root element, surrounded only by a declaration, a doctype, comments
# and processing instructions. Group 1 captures the root name, group 2 the rest up to its end tag.
_XML_MISC_PATTERN = r"(?:\s++|<!--.*?-->|<\?(?!xml\s).*?\?>)*+"
_XML_PROLOG_PATTERN = rf"\uFEFF?(?:<\?xml\s.*?\?>)?+{_XML_MISC_PATTERN}(?:<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*)?>{_XML_MISC_PATTERN})?+"
_ROOT_NAME_PATTERN = rf"(?s)\A{_XML_PROLOG_PATTERN}<([^\s<>/!?]++)"
_PAIRED_ROOT_PATTERN = rf"{_ROOT_NAME_PATTERN}([\s>].*)</\1\s*>{_XML_MISC_PATTERN}\z"
_SELF_CLOSING_ROOT_PATTERN = rf"{_ROOT_NAME_PATTERN}[^<>]*/>{_XML_MISC_PATTERN}\z"

# Spark matches elements to the schema case-insensitively, but in XML <point> is not <Point>. Match the
# start of tags that differ only in case so they can be renamed. The most common tags are skipped first.
_SCHEMA_TAGS_PATTERN = "|".join(
    map(re.escape, re.findall(r"([\w.]+)`?:? (?:array|struct|string)", DOCUMENT_SCHEMA))
)
_CASE_MISMATCH_TAG_PATTERN = (
    r"</?+(?!Point>|position>|quantity>)"
    rf"(?:[^\s<>/:]++:)?+(?!(?:{_SCHEMA_TAGS_PATTERN})[\s/>])(?=(?i:{_SCHEMA_TAGS_PATTERN})[\s/>])"
)


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each ``body`` once, returning one row per document. Malformed XML never fails the job.

    Adds ``root_name``, which is null unless the body is well-formed XML, and the raw ``series``
    and ``reasons`` arrays.
    """
    body, content = F.col("body"), F.col("content")
    # The XML parser ignores anything after the root element. A renamed root can only close at the
    # last tag, so concatenated documents are detected as malformed too. The extra '>' closes the start
    # tag of an empty root, and is harmless text otherwise.
    normalized_xml = F.concat(
        F.lit("<_root"),
        F.regexp_replace(content, _CASE_MISMATCH_TAG_PATTERN, "$0_"),
        F.lit(" ></_root>"),
    )
    has_one_root = (content != "") | body.rlike(_SELF_CLOSING_ROOT_PATTERN)
    parse_result = F.struct(
        F.when(has_one_root, F.regexp_extract(body, _ROOT_NAME_PATTERN, 1)).alias(
            "root"
        ),
        F.from_xml(normalized_xml, DOCUMENT_SCHEMA, _XML_OPTIONS).alias("tree"),
    )
    is_well_formed = (
        F.col("xml.root").isNotNull() & F.col("xml.tree._corrupt_record").isNull()
    )
    return (
        repartition_for_parsing(documents, "doc_id")
        .withColumn("content", F.regexp_extract(body, _PAIRED_ROOT_PATTERN, 2))
        .withColumn("xml", evaluate_once(parse_result))
        .withColumns(
            {
                "root_name": F.when(
                    is_well_formed, F.substring_index("xml.root", ":", -1)
                ),
                "series": _empty_if_null(
                    F.when(is_well_formed, F.col("xml.tree.TimeSeries"))
                ),
                "reasons": _empty_if_null(
                    F.when(is_well_formed, F.col("xml.tree.Reason"))
                ),
            }
        )
        .drop("content", "xml")
    )


def read_points(documents: DataFrame) -> DataFrame:
    """Return one row per point with a timestamp and a value. ``point_no`` increases in document order."""
    return _explode_points(parse_documents(documents), _extract_periods()).filter(
        F.col("ts").isNotNull()
    )


def read_points_and_rejects(documents: DataFrame) -> DataFrame:
    """Return the rows of :func:`read_points`, plus a ``rejection`` row per document with no valid points."""
    rejection_details = F.struct(
        *(value.alias(name) for name, value in rejection_columns().items()), "body"
    )
    validated = (
        parse_documents(documents)
        .withColumn("periods", _extract_periods())
        .withColumn(
            "rejection",
            F.when(~F.exists("periods", _has_valid_point), rejection_details),
        )
    )
    exploded = _explode_points(
        validated, F.when(F.col("rejection").isNull(), F.col("periods")), "rejection"
    )
    return exploded.filter(F.col("ts").isNotNull() | F.col("rejection").isNotNull())


def element_counts() -> dict[str, Column]:
    """Return columns that count a parsed document's series, periods and points, including invalid ones."""
    periods = _flat_map(
        F.col("series"), lambda series: _empty_if_null(series["Period"])
    )
    return {
        "series_count": F.size("series"),
        "period_count": F.size(periods),
        "point_count": F.aggregate(
            periods,
            F.lit(0),
            lambda total, period: total + F.size(_empty_if_null(period["Point"])),
        ),
    }


def rejection_columns() -> dict[str, Column]:
    """Return columns explaining why a parsed document has no points, with any acknowledgement's reason details."""
    has_series = F.size("series") > 0
    is_acknowledgement = ~has_series & (F.col("root_name") == ACKNOWLEDGEMENT_ROOT)
    is_blank = ~or_else(F.col("body").rlike(r"(?U)\S"), False)
    first_reason = F.when(is_acknowledgement, F.get("reasons", 0))
    reason = first_match(
        [
            (has_series, "no_points"),
            (is_blank, "empty"),
            (F.col("root_name").isNull(), "malformed"),
            (is_acknowledgement, "acknowledgement"),
        ],
        "no_series",
    )
    return {
        "reason": reason,
        "reason_count": F.when(is_acknowledgement, F.size("reasons")).otherwise(0),
        "reason_code": first_reason["code"],
        "reason_text": first_reason["text"],
    }


def _explode_points(
    parsed: DataFrame, periods: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode periods into points, keeping at least one row per document. ``ts`` is null unless the point is valid."""
    return (
        parsed.select(
            *DOCUMENT_COLUMNS,
            *passthrough_cols,
            F.posexplode_outer(periods).alias("period_no", "period"),
        )
        .select("*", "period.header", "period.points")
        .select("*", F.posexplode_outer("points").alias("place", "written"))
        .withColumn(
            "point", evaluate_once(_parse_point(F.col("header"), F.col("written")))
        )
        .select(
            *DOCUMENT_COLUMNS,
            *passthrough_cols,
            (F.shiftleft(F.col("period_no").cast("long"), 32) + F.col("place")).alias(
                "point_no"
            ),
            "header.bidding_zone",
            "header.generation_type",
            "point.*",
        )
    )


def _extract_periods() -> Column:
    """Extract a parsed document's periods, each with its ``points`` and a ``header`` of shared fields."""

    def parse_period(series: Column, period: Column) -> Column:
        zone = F.coalesce(
            _null_if_empty(series["outBiddingZone_Domain.mRID"]),
            _null_if_empty(series["in_Domain.mRID"]),
        )
        start = parse_instant(period["timeInterval"]["start"])
        header = F.struct(
            zone.alias("bidding_zone"),
            _null_if_empty(series["MktPSRType"]["psrType"]).alias("generation_type"),
            start.alias("start"),
            _resolution_minutes(period["resolution"]).alias("step"),
            minutes_between(start, timestamp_literal(datetime.min)).alias(
                "least_offset"
            ),
            minutes_between(start, timestamp_literal(datetime.max)).alias(
                "greatest_offset"
            ),
        )
        return F.struct(
            header.alias("header"), _empty_if_null(period["Point"]).alias("points")
        )

    def parse_series_periods(series: Column) -> Column:
        return F.transform(
            _empty_if_null(series["Period"]),
            lambda period: parse_period(series, period),
        )

    return _flat_map(F.col("series"), parse_series_periods)


def _parse_point(header: Column, point: Column) -> Column:
    """Parse a point into a struct of ``ts`` and ``quantity``, or null if either is missing or invalid."""
    value = F.coalesce(
        parse_number(point["quantity"]), parse_number(point["price.amount"])
    )
    offset = (point["position"].try_cast("long") - 1.0) * header["step"]
    # An extreme position would exceed the supported timestamp range and overflow the addition.
    is_in_range = offset.between(header["least_offset"], header["greatest_offset"])
    ts = F.timestamp_add("MINUTE", offset.cast("long"), header["start"])
    return F.when(
        value.isNotNull() & is_in_range,
        F.struct(ts.alias("ts"), value.alias("quantity")),
    )


def _has_valid_point(period: Column) -> Column:
    return F.exists(
        period["points"],
        lambda point: _parse_point(period["header"], point).isNotNull(),
    )


def _resolution_minutes(resolution: Column) -> Column:
    def parse_duration(unit: str) -> Column:
        return _null_if_empty(
            F.regexp_extract(resolution, rf"\APT(\d+){unit}\z", 1)
        ).try_cast("double")

    return F.coalesce(
        parse_duration("M"), parse_duration("H") * 60, F.lit(DEFAULT_RESOLUTION_MINUTES)
    )


def _empty_if_null(elements: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(elements, F.array())


def _flat_map(elements: Column, func: Callable[[Column], Column]) -> Column:
    return F.flatten(F.transform(elements, func))


def _null_if_empty(element: Column) -> Column:
    return F.when(element != "", element)
