-- One row per item of a readable payload and key, the last of a repeated key counting. An empty item has a null key.
-- uses: readable_payloads
SELECT
    products,
    CAST(item_no AS INTEGER) AS item_no,
    marked_key[2:] AS item_key,
    CASE
        WHEN marked IS NULL THEN 'null'
        WHEN marked[1] = 's' THEN 'text'
        WHEN marked[1] = 'n' THEN 'number'
        ELSE 'other'
    END AS kind,
    CASE WHEN marked[1] IN ('s', 'n') THEN marked[2:] ELSE marked END AS written
FROM (
    SELECT
        products, item_no,
        unnest(json_keys(item)) AS marked_key,
        unnest(json_extract_string(item, '$.*')) AS marked,
        unnest(range(greatest(len(json_keys(item)), 1))) AS key_no
    FROM (
        SELECT products, unnest(json_extract(strict_json, '$[*]')) AS item, unnest(range(1, item_count + 1)) AS item_no
        FROM readable_payloads
    )
)
QUALIFY key_no = max(key_no) OVER (PARTITION BY products, item_no, marked_key)
