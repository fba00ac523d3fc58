"""Closed-form statistics derived from means and covariances, which require only a single aggregation."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    forall,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfrank.operators.ranking import with_average_rank

Matrix = list[list[Column]]

# If the other inputs leave less than this fraction of an input's variance unexplained, treat it as rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson correlation for every ordered pair of ``columns``, in long format; null if either is constant."""
    pairs = [
        struct(
            lit(columns[a]).alias("signal_a"),
            lit(columns[b]).alias("signal_b"),
            col("row_count").alias("entities"),
            _correlation(a, b).alias("correlation"),
        )
        for a, b in product(range(len(columns)), repeat=2)
    ]
    return _compute_moments(df, columns, by).select(*by, inline(array(*pairs)))


def rank_correlation_matrix(
    df: DataFrame, columns: Sequence[str], key: str, by: Sequence[str]
) -> DataFrame:
    """Like :func:`correlation_matrix`, but with Spearman correlation. ``key`` must be unique per ``by`` group."""
    unpivoted_df = df.unpivot(
        [*by, key],
        [col(column).cast("double") for column in columns],
        "variable",
        "value",
    )
    ranked_df = with_average_rank(unpivoted_df, "value", key, [*by, "variable"])
    rank_exprs = [
        F.max(when(col("variable") == column, col("mean_rank"))).alias(column)
        for column in columns
    ]
    return correlation_matrix(ranked_df.groupBy(*by, key).agg(*rank_exprs), columns, by)


def variance_inflation_factors(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Compute each input's ``r2`` from a least-squares fit on the other inputs, and its VIF, ``1 / (1 - r2)``.

    Both are null for all inputs if there are too few rows, or if any input is constant or perfectly collinear.
    """

    def unexplained_variance_ratio(target: int) -> Column:
        predictors = [index for index in range(len(inputs)) if index != target]
        target_covariances = [_covariance(index, target) for index in predictors]
        coefficients = _solve_linear_system(
            [[_covariance(a, b) for b in predictors] for a in predictors],
            target_covariances,
        )
        r2 = try_divide(
            _dot(coefficients, target_covariances), _covariance(target, target)
        )
        return when(col(f"varies_{target}"), 1 - r2)

    ratios = array(*map(unexplained_variance_ratio, range(len(inputs))))
    ratios_df = _compute_moments(df, inputs).select(
        "row_count", ratios.alias("unexplained")
    )
    is_defined = (col("row_count") > len(inputs)) & forall(
        "unexplained", lambda x: x > _COLLINEARITY_TOLERANCE
    )
    ratio = when(is_defined, least(col("unexplained")[col("index")], lit(1.0)))
    return ratios_df.select(
        "*", posexplode(lit(list(inputs))).alias("index", "feature")
    ).select(
        "feature",
        "row_count",
        (1 - ratio).alias("r2"),
        (1 / ratio).alias("variance_inflation"),
    )


def fit_ridge_per_group(
    df: DataFrame,
    inputs: Sequence[str],
    label_col: str,
    by: Sequence[str],
    alpha: float,
) -> DataFrame:
    """Fit one ridge model per ``by`` group, returning ``row_count``, ``coefficients``, ``intercept`` and ``r2``.

    Each model minimises the residual sum of squares plus ``alpha`` times the sum of squared coefficients. The normal
    equations are solved from the group's moments, so groups can be of any size.
    """
    indices = range(len(inputs))
    label_index = len(inputs)
    penalty = try_divide(lit(float(alpha)), "row_count")
    normal_matrix = [
        [_covariance(a, b) + penalty if a == b else _covariance(a, b) for b in indices]
        for a in indices
    ]
    label_covariances = [_covariance(a, label_index) for a in indices]
    fitted_df = _compute_moments(df, [*inputs, label_col], by).withColumn(
        "coefficients", array(*_solve_linear_system(normal_matrix, label_covariances))
    )

    coefficients = [col("coefficients")[i] for i in indices]
    explained_variance = _dot(coefficients, label_covariances) + penalty * _dot(
        coefficients, coefficients
    )
    return fitted_df.select(
        *by,
        "row_count",
        "coefficients",
        (
            col(f"mean_{label_index}")
            - _dot(coefficients, [col(f"mean_{i}") for i in indices])
        ).alias("intercept"),
        try_divide(explained_variance, _covariance(label_index, label_index)).alias(
            "r2"
        ),
    )


def _compute_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    pairs = combinations_with_replacement(range(len(columns)), 2)
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        *(avg(column).alias(f"mean_{i}") for i, column in enumerate(columns)),
        *(
            (F.max(column) > F.min(column)).alias(f"varies_{i}")
            for i, column in enumerate(columns)
        ),
        *(
            covar_pop(columns[a], columns[b]).alias(f"covariance_{a}_{b}")
            for a, b in pairs
        ),
    )


def _covariance(a: int, b: int) -> Column:
    return col(f"covariance_{min(a, b)}_{max(a, b)}")


def _correlation(a: int, b: int) -> Column:
    ratio = try_divide(_covariance(a, b), sqrt(_covariance(a, a) * _covariance(b, b)))
    return when(
        col(f"varies_{a}") & col(f"varies_{b}"),
        greatest(lit(-1.0), least(lit(1.0), ratio)),
    )


def _dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    return reduce(operator.add, map(operator.mul, left, right))


def _solve_linear_system(matrix: Matrix, rhs: Sequence[Column]) -> list[Column]:
    """Solve by Gaussian elimination on column expressions; null if the matrix is singular. For small systems only."""
    (pivot, *pivot_row_tail), *remaining_rows = matrix
    if not remaining_rows:
        return [try_divide(rhs[0], pivot)]
    factors = [try_divide(row[0], pivot) for row in remaining_rows]
    sub_solution = _solve_linear_system(
        [
            [row[j + 1] - factors[i] * entry for j, entry in enumerate(pivot_row_tail)]
            for i, row in enumerate(remaining_rows)
        ],
        [rhs[i + 1] - factor * rhs[0] for i, factor in enumerate(factors)],
    )
    return [
        try_divide(rhs[0] - _dot(pivot_row_tail, sub_solution), pivot),
        *sub_solution,
    ]
