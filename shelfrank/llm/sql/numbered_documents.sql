SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no, doc_id, coalesce(text, '') AS text,
       translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
FROM documents
