"""Pack size extraction from English and Thai product titles."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    struct,
    translate,
    try_element_at,
    when,
)

THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"

# Maps each unit spelling to (base unit, conversion factor).
UNITS = {
    "ml": ("ml", 1),
    "มล": ("ml", 1),
    "l": ("ml", 1000),
    "ลิตร": ("ml", 1000),
    "g": ("g", 1),
    "กรัม": ("g", 1),
    "kg": ("g", 1000),
    "กก": ("g", 1000),
    "pcs": ("piece", 1),
    "ชิ้น": ("piece", 1),
}

PACK_SIZE_PATTERN = (
    rf"(?i)(?<![a-z0-9.])(\d++(?:\.\d++)?) ?({'|'.join(UNITS)})(?![a-z])"
)


def to_ascii_digits(text: Column | str) -> Column:
    """Replace Thai digits with 0-9."""
    return translate(text, THAI_DIGITS, string.digits)


def pack_size(name: Column | str) -> Column:
    """Extract the first pack size in a raw title as a `quantity`, `base_unit` struct; null if missing or zero."""
    text = to_ascii_digits(name)
    number = regexp_extract(text, PACK_SIZE_PATTERN, 1).try_cast("double")
    conversions = [
        struct(lit(base).alias("base"), lit(factor).alias("factor"))
        for base, factor in UNITS.values()
    ]
    unit_lookup = map_from_arrays(lit(list(UNITS)), array(*conversions))
    unit = try_element_at(
        unit_lookup, lower(regexp_extract(text, PACK_SIZE_PATTERN, 2))
    )
    return when(
        number > 0,
        struct(
            (number * unit["factor"]).alias("quantity"), unit["base"].alias("base_unit")
        ),
    )
