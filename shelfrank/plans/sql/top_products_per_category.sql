-- The ten best products of each category.
-- uses: product_scores_csv_export, product_categories
SELECT
    category,
    CAST(row_number() OVER (
        PARTITION BY category ORDER BY CAST(printf('%.8e', popularity_score) AS DOUBLE) DESC, product_id
    ) AS INTEGER) AS position,
    product_id, popularity_score
FROM (SELECT product_id, popularity_score FROM product_scores_csv_export WHERE popularity_score IS NOT NULL)
JOIN product_categories USING (product_id)
QUALIFY position <= 10
