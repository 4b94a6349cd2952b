"""Column functions: blank tests, date parsing, name normal forms, links and seeded draws."""

from vellum.functions.columns import (
    blank_to_null,
    canonical_status,
    col_of,
    is_blank,
    is_padded,
    iso_date,
    link_target,
    normal_name,
    strip_spaces,
    utc_date,
)
from vellum.functions.draws import choose, draw, draw_row, hash32

__all__ = [
    "blank_to_null",
    "canonical_status",
    "choose",
    "col_of",
    "draw",
    "draw_row",
    "hash32",
    "is_blank",
    "is_padded",
    "iso_date",
    "link_target",
    "normal_name",
    "strip_spaces",
    "utc_date",
]
