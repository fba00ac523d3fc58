-- Brand scores and positions in the four modes.
-- uses: scaled_signals
WITH ranked AS (
    SELECT
        mode, entity AS brand, popularity_score,
        row_number() OVER (
            PARTITION BY mode ORDER BY CAST(printf('%.8e', popularity_score) AS DOUBLE) DESC NULLS LAST, entity
        ) AS position
    FROM scaled_signals
    WHERE grain = 'brand' AND mode <> 'plain'
)
SELECT ranked.*, overall.position AS all_time_position
FROM ranked
LEFT JOIN ranked AS overall ON overall.brand = ranked.brand AND overall.mode = 'all_time'
