-- Product positions with and without recency weighting.
-- uses: scaled_signals, feed_rows
WITH ranked AS (
    SELECT
        mode, CAST(entity AS BIGINT) AS product_id, popularity_score AS score,
        row_number() OVER (
            PARTITION BY mode
            ORDER BY CAST(printf('%.8e', popularity_score) AS DOUBLE) DESC NULLS LAST, CAST(entity AS BIGINT)
        ) AS place
    FROM scaled_signals
    WHERE grain = 'product'
), first_views AS (
    SELECT product_id, CAST(min(arrival_time) AS DATE) AS first_seen
    FROM feed_rows
    WHERE feed = 'product_viewed'
    GROUP BY product_id
)
SELECT
    product_id, first_seen, plain.score AS plain_score, weighted.score AS recency_score,
    plain.place AS plain_position, weighted.place AS recency_position, plain.place - weighted.place AS places_gained
FROM ranked AS plain
JOIN ranked AS weighted USING (product_id)
JOIN first_views USING (product_id)
WHERE plain.mode = 'plain' AND weighted.mode = 'recency'
