-- Brand positions in two consecutive fortnights.
-- uses: fortnight_scores_backfill
WITH ranked AS (
    SELECT
        as_of, brand, popularity_score AS score,
        row_number() OVER (
            PARTITION BY as_of ORDER BY CAST(printf('%.8e', popularity_score) AS DOUBLE) DESC, brand
        ) AS place
    FROM fortnight_scores_backfill
    WHERE popularity_score IS NOT NULL
)
SELECT
    brand,
    earlier.score AS previous_score,
    later.score AS current_score,
    earlier.place AS previous_position,
    later.place AS current_position,
    earlier.place - later.place AS places_gained,
    CASE
        WHEN earlier.place IS NULL THEN 'entered'
        WHEN later.place IS NULL THEN 'left'
        ELSE ['down', 'same', 'up'][2 + sign(places_gained)]
    END AS movement
FROM (SELECT * FROM ranked WHERE as_of = DATE '2023-06-17') AS earlier
FULL JOIN (SELECT * FROM ranked WHERE as_of = DATE '2023-07-01') AS later USING (brand)
