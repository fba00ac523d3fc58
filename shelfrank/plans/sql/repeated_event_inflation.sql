-- Rows, events and copies per feed.
SELECT
    feed, row_count,
    ids + row_count - identified AS event_count,
    identified - variants AS exact_copies,
    variants - ids AS changed_copies,
    row_count / nullif(event_count, 0) AS inflation
FROM (
    SELECT
        'product_viewed' AS feed, count(*) AS row_count, count(id) AS identified, count(DISTINCT id) AS ids,
        count(DISTINCT t) FILTER (id IS NOT NULL) AS variants
    FROM product_viewed AS t
    UNION ALL
    SELECT 'order_completed', count(*), count(id), count(DISTINCT id), count(DISTINCT t) FILTER (id IS NOT NULL)
    FROM order_completed AS t
    UNION ALL
    SELECT 'wishlist_to_cart', count(*), count(id), count(DISTINCT id), count(DISTINCT t) FILTER (id IS NOT NULL)
    FROM wishlist_to_cart AS t
    UNION ALL
    SELECT 'wishlist_adds', count(*), count(id), count(DISTINCT id), count(DISTINCT t) FILTER (id IS NOT NULL)
    FROM wishlist_adds AS t
    UNION ALL
    SELECT 'cart_adds', count(*), count(id), count(DISTINCT id), count(DISTINCT t) FILTER (id IS NOT NULL)
    FROM cart_adds AS t
)
