WITH document_lines AS (
    SELECT doc_id, lower(rtrim(doc_kind)) AS kind, unnest(lines) AS line FROM store_document
),
errors AS (
    SELECT l.ref_header_id AS doc_id, l.created_at
    FROM integration_log l
    WHERE lower(rtrim(l.log_status)) = 'e' AND EXISTS (
        SELECT 1 FROM document_lines d
        WHERE d.doc_id = l.ref_header_id AND d.line.line_id = l.ref_detail_id
          AND (d.kind = 'so' AND lower(rtrim(l.log_type)) = 'ws_itemjournal'
               OR d.kind = 'cr' AND lower(rtrim(d.line.return_type)) IN ('salesreconcile', 'refund', 'exchange')))
),
numbers AS (
    SELECT doc_id, document_no FROM $sales_document_numbers AS s
    UNION ALL
    SELECT doc_id, document_no FROM $return_document_numbers AS r
),
failed AS (SELECT doc_id, CAST(min(created_at) AS DATE) AS failed_on FROM errors GROUP BY doc_id),
posted AS (
    SELECT n.doc_id, CAST(min(i.posting_date) AS DATE) AS posted_on
    FROM numbers n JOIN item_ledger i ON i.document_no = n.document_no AND i.entry_type = 1
    GROUP BY n.doc_id
),
stuck AS (
    SELECT * FROM failed LEFT JOIN posted USING (doc_id) WHERE posted_on IS NULL OR posted_on > failed_on
),
changes AS (
    SELECT failed_on AS day, 1 AS opened, 0 AS cleared FROM stuck
    UNION ALL
    SELECT posted_on, 0, 1 FROM stuck WHERE posted_on IS NOT NULL
),
days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM changes
)
SELECT day, coalesce(sum(opened), 0) AS opened, coalesce(sum(cleared), 0) AS cleared,
       sum(coalesce(sum(opened), 0) - coalesce(sum(cleared), 0)) OVER (ORDER BY day) AS open_documents
FROM days LEFT JOIN changes USING (day)
GROUP BY day
