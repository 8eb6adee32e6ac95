"""Column functions: strict text parsers and trip-domain scalar expressions."""

from tripyard.functions.parsing import (
    blank_to_null,
    parse_declared,
    parse_number,
    parse_timestamp,
    parse_whole,
    parsed_landing,
)
from tripyard.functions.trips import (
    coordinate_text,
    date_parts,
    indicator,
    rounded_ratio,
    row_text,
    seconds_between,
    text_date_parts,
    tips_rate,
    uniform_value,
    unit_hash,
)

__all__ = [
    "blank_to_null",
    "coordinate_text",
    "date_parts",
    "indicator",
    "parse_declared",
    "parse_number",
    "parse_timestamp",
    "parse_whole",
    "parsed_landing",
    "rounded_ratio",
    "row_text",
    "seconds_between",
    "text_date_parts",
    "tips_rate",
    "uniform_value",
    "unit_hash",
]
