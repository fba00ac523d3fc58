"""Min-max scaling. The input is scanned twice, to compute bounds and to scale, so pass a materialized DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import NumericType

from shelfrank.operators.joins import join_aggregate


def min_max_scale(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    by: Sequence[str] = (),
    if_constant: float | None = None,
) -> DataFrame:
    """Scale ``columns`` to ``(x - min) / (max - min)``, globally or within each ``by`` group.

    If ``columns`` maps input names to output names, the scaled columns are added alongside the originals. A constant
    column is set to ``if_constant``. Nulls are preserved.
    """
    output_cols = (
        dict(columns)
        if isinstance(columns, Mapping)
        else {column: column for column in columns}
    )
    bound_exprs = {f"_min_{column}": F.min(column) for column in output_cols}
    bound_exprs |= {f"_max_{column}": F.max(column) for column in output_cols}
    bounds_df = df.groupBy(*by).agg(
        *(expr.cast("double").alias(name) for name, expr in bound_exprs.items())
    )
    if by:
        with_bounds_df = join_aggregate(df, bounds_df, by).select(
            *df.columns, *bound_exprs
        )
    else:
        bounds = bounds_df.first().asDict()
        with_bounds_df = df.withColumns(
            {name: lit(value).cast("double") for name, value in bounds.items()}
        )
    scaled_exprs = {
        output_col: _min_max_expr(column, if_constant)
        for column, output_col in output_cols.items()
    }
    return with_bounds_df.withColumns(scaled_exprs).drop(*bound_exprs)


def scale_numeric_columns(df: DataFrame, key: str) -> DataFrame:
    """Min-max scale every numeric column except ``key``, leaving the other columns unchanged."""
    numeric_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name != key
    ]
    return min_max_scale(df, numeric_cols)


def rescale_score(
    df: DataFrame, score_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rescale a final score to [0, 1]. A constant score becomes 0."""
    return min_max_scale(df, {score_col: output_col}, by, if_constant=0.0)


def _min_max_expr(column: str, if_constant: float | None) -> Column:
    value = col(column)
    low = col(f"_min_{column}")
    high = col(f"_max_{column}")
    return when(high > low, (value - low) / (high - low)).when(
        value.isNotNull(), if_constant
    )
