"""Column-level helpers.  Every function returns a native Spark ``Column``."""

from civicframe.functions.numbers import (
    NUMBER_PATTERN,
    parse_censored,
    parse_code,
    parse_count,
    parse_grade,
    parse_number,
    range_midpoint,
    ratio,
    relative_change,
    ten_thousandths,
    round_half_even,
)
from civicframe.functions.rows import row_max, row_null_count, row_sum
from civicframe.functions.text import (
    concat_label,
    normalize_name,
    plain_name,
    snake_name,
    snake_name_column,
    split_columns,
    split_geography,
    tidy_text,
)

__all__ = [
    "NUMBER_PATTERN",
    "concat_label",
    "normalize_name",
    "parse_censored",
    "parse_code",
    "parse_count",
    "parse_grade",
    "parse_number",
    "plain_name",
    "range_midpoint",
    "ratio",
    "relative_change",
    "ten_thousandths",
    "round_half_even",
    "row_max",
    "row_null_count",
    "row_sum",
    "snake_name",
    "snake_name_column",
    "split_columns",
    "split_geography",
    "tidy_text",
]
