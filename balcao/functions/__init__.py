"""Column expressions shared by the readers, operators and jobs."""

from balcao.functions.columns import (
    VALUE_TYPE,
    bonus_amount,
    code_equals_number,
    drop_trailing_cr,
    numeric_text,
    once,
    order_value,
    strict_bigint,
    strict_date,
    strict_decimal,
    strict_timestamp_ntz,
    year_bounds,
    in_year,
)

__all__ = [
    "VALUE_TYPE",
    "bonus_amount",
    "code_equals_number",
    "drop_trailing_cr",
    "numeric_text",
    "once",
    "order_value",
    "strict_bigint",
    "strict_date",
    "strict_decimal",
    "strict_timestamp_ntz",
    "year_bounds",
    "in_year",
]
