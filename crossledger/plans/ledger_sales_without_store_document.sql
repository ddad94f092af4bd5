WITH sales AS (
    SELECT string_split(substr(doc_no, 4), '_') AS p FROM store_document WHERE doc_kind = 'SO' AND starts_with(doc_no, 'SO_')
), returns AS (
    SELECT replace(string_split(doc_no, 'CR_')[-1], '_', '') AS tail FROM store_document WHERE doc_kind = 'CR' AND contains(doc_no, 'CR_')
), numbers AS (
    SELECT p[1] || regexp_replace(p[2], '^20', '') || p[3] AS number FROM sales WHERE len(p) = 3
    UNION
    SELECT CASE WHEN length(tail) > 10 AND substr(tail, 9, 2) = '20' THEN substr(tail, 1, 8) || substr(tail, 11) ELSE tail END
    FROM returns WHERE tail <> ''
), ledger AS (
    SELECT * FROM ledger_delta
    UNION ALL BY NAME
    SELECT * FROM item_ledger i WHERE NOT EXISTS (SELECT 1 FROM ledger_delta d WHERE d.entry_no = i.entry_no)
)
SELECT entry_no, document_no, item_no, location_code, posting_date, quantity
FROM ledger l
WHERE entry_type = 1 AND NOT EXISTS (SELECT 1 FROM numbers n WHERE n.number = l.document_no)
