-- uses: numbered_documents
WITH lines AS (
    SELECT row_no, doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no,
           regexp_replace(unnest(string_split(lowered, chr(10))), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM numbered_documents
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT [doc_id]) OVER (PARTITION BY key) >= 10 AS is_common FROM lines
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_common), '')) AS kept_sha256
FROM judged
GROUP BY row_no, doc_id
