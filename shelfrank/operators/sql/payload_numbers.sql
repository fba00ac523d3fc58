-- The finite decimal numbers written in payloads, as doubles and, where whole, as ids.
-- uses: payload_entries
SELECT
    written,
    CAST(written AS DOUBLE) AS as_double,
    CASE WHEN precise = floor(precise) THEN TRY_CAST(precise AS BIGINT) END AS as_id
FROM (SELECT DISTINCT written, TRY_CAST(written AS DECIMAL(38, 18)) AS precise FROM payload_entries)
WHERE regexp_full_match(written, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(written AS DOUBLE))
