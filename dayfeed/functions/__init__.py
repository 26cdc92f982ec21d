"""Column-level functions: cleansing, typing, charsets and fixed-width cutting."""

from dayfeed.functions.charset import decode_columns, encode_fixed_width, is_malformed, split_fixed_width, transcode
from dayfeed.functions.cleanse import (
    cleanse_expr,
    cleanse_table,
    cleansed_text,
    failed_parse,
    parse_date,
    parse_dates,
    parse_decimal,
    parse_decimals,
    strip_trailing_dot,
    strip_trailing_dots,
    trim_columns,
    trim_spaces,
)

__all__ = [
    "cleanse_expr",
    "cleanse_table",
    "cleansed_text",
    "decode_columns",
    "encode_fixed_width",
    "failed_parse",
    "is_malformed",
    "parse_date",
    "parse_dates",
    "parse_decimal",
    "parse_decimals",
    "split_fixed_width",
    "strip_trailing_dot",
    "strip_trailing_dots",
    "transcode",
    "trim_columns",
    "trim_spaces",
]
