WITH returns AS (
    SELECT doc_id, doc_no, replace(string_split(doc_no, 'CR_')[-1], '_', '') AS tail
    FROM store_document
    WHERE lower(rtrim(doc_kind)) = 'cr'
)
SELECT doc_id, doc_no,
       CASE WHEN position('CR_' IN doc_no) > 0
            THEN nullif(CASE WHEN length(tail) > 10 AND substr(tail, 9, 2) = '20'
                             THEN substr(tail, 1, 8) || substr(tail, 11)
                             ELSE tail END, '')
       END AS document_no
FROM returns
