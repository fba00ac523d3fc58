-- Spearman's coefficient between each predictor and the next fortnight's units.
-- uses: fortnight_scores_backfill, repaired_lines
WITH cases AS (
    SELECT
        as_of,
        unnest(['popularity_score', 'clicks', 'no_of_purchases']) AS predictor,
        unnest([CAST(printf('%.8e', popularity_score) AS DOUBLE), clicks, no_of_purchases]) AS predicted,
        (
            SELECT coalesce(sum(quantity), 0)
            FROM repaired_lines AS sold
            WHERE sold.brand = scored.brand AND sold.event_date BETWEEN scored.as_of + 1 AND scored.as_of + 14
        ) AS outcome
    FROM fortnight_scores_backfill AS scored
    WHERE popularity_score IS NOT NULL AND as_of <= DATE '2023-06-17'
), ranks AS (
    SELECT
        as_of, predictor,
        rank() OVER (PARTITION BY as_of, predictor ORDER BY predicted)
            + (count(*) OVER (PARTITION BY as_of, predictor, predicted) - 1) / 2 AS x,
        rank() OVER (PARTITION BY as_of, predictor ORDER BY outcome)
            + (count(*) OVER (PARTITION BY as_of, predictor, outcome) - 1) / 2 AS y
    FROM cases
)
SELECT
    as_of, predictor, count(*) AS brand_count,
    CASE WHEN max(x) > min(x) AND max(y) > min(y) THEN corr(x, y) END AS rank_correlation
FROM ranks
GROUP BY as_of, predictor
