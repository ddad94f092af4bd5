WITH derived AS (
    SELECT document_no FROM $sales_document_numbers AS s
    UNION ALL
    SELECT document_no FROM $return_document_numbers AS r
)
SELECT DISTINCT document_no
FROM derived
WHERE document_no IS NOT NULL
  AND document_no IN (SELECT document_no FROM item_ledger WHERE entry_type = 1)
