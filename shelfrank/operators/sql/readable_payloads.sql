-- Every readable payload as strict JSON, rebuilt token by token. Strings start with 's'; bare numbers become strings
-- that start with 'n'.
SELECT products, strict_json, CAST(json_array_length(strict_json) AS INTEGER) AS item_count
FROM (
    SELECT
        products,
        array_to_string(list_transform(tokens, lambda token: token[1]), '') AS outline,
        array_to_string(list_transform(tokens, lambda token: CASE
            WHEN length(token) > 1 AND token[1] IN ('"', '''') THEN concat('"s', array_to_string(list_transform(
                regexp_extract_all(token[2:-2], '\\.|"|[^\\"]+'),
                lambda piece: CASE piece WHEN '\''' THEN '''' WHEN '"' THEN '\"' ELSE piece END), ''), '"')
            WHEN regexp_full_match(token, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN '"n' || token || '"'
            WHEN token IN ('None', 'null') THEN 'null'
            WHEN token IN ('True', 'true', 'False', 'false') THEN lower(token)
            WHEN regexp_full_match(token, '[\[\]{}:, \t\r\n]') THEN token
            ELSE '?'
        END), '') AS strict_json
    FROM (
        SELECT
            products,
            regexp_extract_all(products, '"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[\w.+-]+|(?s:.)') AS tokens
        FROM (SELECT DISTINCT products FROM order_completed)
    )
)
WHERE CASE WHEN json_valid(strict_json) AND NOT regexp_matches(outline, ',\s*[\]}]|[\d-]\s*:') THEN
    json_type(strict_json) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(strict_json, '$[*]'))
END
