-- Brands that share their folded form with another.
SELECT
    brand, folded_brand,
    first_value(brand) OVER (PARTITION BY folded_brand ORDER BY clicks DESC, brand) AS main_spelling,
    clicks,
    CAST(sum(clicks) OVER (PARTITION BY folded_brand) AS BIGINT) AS group_clicks
FROM (
    SELECT brand, trim(lower(nfc_normalize(brand)), ' ') AS folded_brand, count(*) AS clicks
    FROM product_viewed
    GROUP BY brand
)
WHERE folded_brand <> ''
QUALIFY count(*) OVER (PARTITION BY folded_brand) > 1
