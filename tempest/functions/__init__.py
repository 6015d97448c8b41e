"""Column expressions shared across operators."""

from tempest.functions.columns import (
    AFRICA_BOX,
    EVENT_NAMES,
    TEMPERATURE_ELEMENTS,
    TEMPERATURE_RANGE,
    TENTHS_ELEMENTS,
    BoundingBox,
    class_name,
    converted_value,
    country_code,
    in_box,
    quality_passed,
    region_of,
    season_of,
    ymd_date,
)

__all__ = [
    "AFRICA_BOX",
    "EVENT_NAMES",
    "TEMPERATURE_ELEMENTS",
    "TEMPERATURE_RANGE",
    "TENTHS_ELEMENTS",
    "BoundingBox",
    "class_name",
    "converted_value",
    "country_code",
    "in_box",
    "quality_passed",
    "region_of",
    "season_of",
    "ymd_date",
]
