"""Column expressions for splitting CSV records and normalizing brand names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    pandas_udf,
    regexp_extract_all,
    replace,
    when,
)
from pyspark.sql.types import StringType

# An RFC 4180 field: either quoted, with inner quotes doubled, or unquoted, with no quotes, commas or line breaks.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'


def split_csv_record(record: Column) -> Column:
    """Split an RFC 4180 record into fields, keeping their quotes. Null unless the input is exactly one valid record."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_CSV_FIELD_PATTERN}),")
    )
    return when(
        record.rlike(rf"^(?:(?:{_CSV_FIELD_PATTERN}),)*+(?:{_CSV_FIELD_PATTERN})\z"),
        fields,
    )


def unquote_cell(cell: Column) -> Column:
    """Unquote and unescape a field from :func:`split_csv_record`. Empty fields become null."""
    unquoted = cell.substr(lit(2), length(cell) - 2)
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(cell)
    )


@pandas_udf(StringType())
def fold_spelling(text: pd.Series) -> pd.Series:
    """Normalize to NFC, lowercase and trim spaces. Uses a pandas UDF because Spark has no Unicode normalization."""
    return text.str.normalize("NFC").str.lower().str.strip(" ")
