-- Two fortnights merged by brand, the later winning.
-- uses: fortnight_scores_backfill
SELECT
    brand, as_of, popularity_score,
    CASE
        WHEN count(*) OVER (PARTITION BY brand) = 2 THEN 'replaced'
        WHEN as_of = DATE '2023-07-01' THEN 'added'
        ELSE 'kept'
    END AS last_action
FROM fortnight_scores_backfill
WHERE as_of IN (DATE '2023-06-17', DATE '2023-07-01')
QUALIFY as_of = max(as_of) OVER (PARTITION BY brand)
