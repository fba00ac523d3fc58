"""Column expressions for parsing numbers from dirty strings and comparing floating-point results."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    isnan,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"^[+-]?\d++(?:\.0*+)?\z"

COMPARISON_DIGITS = 9


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite: false for NaN and infinities, null for null."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, because a single NaN propagates through sum and max aggregations."""
    return when(~isnan(value), value)


def finite_number(text: Column) -> Column:
    """Parse ``text`` as a double, or return null if it is not a finite decimal number. Exponents are allowed."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def whole_number(text: Column) -> Column:
    """Parse ``text`` as a bigint ('12.0' and '1.2e1' give 12), or return null if it is not an integer or overflows.

    The integer check uses the string's digits, because a double lacks the precision to distinguish large adjacent ids.
    """
    digits = regexp_replace(text, r"[eE].*|\D", "")
    significant_digits = regexp_extract(digits, r"^\d*[1-9]", 0)
    min_exponent = length(regexp_extract(text, r"\.(\d*)", 1)) - (
        length(digits) - length(significant_digits)
    )
    exponent = nullif(regexp_extract(text, r"[eE](.*)", 1), lit("")).try_cast(
        "smallint"
    )
    return (
        when(
            text.rlike(_INTEGER_PATTERN),
            substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(significant_digits == "", 0)
        .when(
            min_exponent <= exponent, text.try_cast("decimal(38,0)").try_cast("bigint")
        )
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse ``text`` as 'bigint' or 'double' using the parsers above. For 'string', return it unchanged."""
    parsers = {"bigint": whole_number, "double": finite_number}
    return text if data_type == "string" else parsers[data_type](text)


def comparable(score: Column) -> Column:
    """Round ``score`` to nine significant digits so that floating-point summation order can't affect a ranking."""
    return when(
        score.isNotNull(),
        format_string(f"%.{COMPARISON_DIGITS - 1}e", score).cast("double"),
    )
