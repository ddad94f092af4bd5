WITH sales_lines AS (
    SELECT doc_id, l.line_id AS line_id
    FROM (SELECT doc_id, unnest(lines) AS l FROM store_document
          WHERE lower(rtrim(doc_kind)) = 'so'
            AND doc_at BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00')
),
return_lines AS (
    SELECT doc_id, l.line_id AS line_id
    FROM (SELECT doc_id, unnest(lines) AS l FROM store_document WHERE lower(rtrim(doc_kind)) = 'cr')
    WHERE lower(rtrim(l.return_type)) IN ('salesreconcile', 'refund', 'exchange')
      AND l.created_at BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
),
errors AS (
    SELECT e.*
    FROM integration_log e
    WHERE lower(rtrim(e.log_status)) = 'e'
      AND ((lower(rtrim(e.log_type)) = 'ws_itemjournal'
            AND EXISTS (SELECT 1 FROM sales_lines s WHERE s.doc_id = e.ref_header_id AND s.line_id = e.ref_detail_id))
           OR EXISTS (SELECT 1 FROM return_lines r WHERE r.doc_id = e.ref_header_id AND r.line_id = e.ref_detail_id))
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ref_header_id ORDER BY log_id) AS rn FROM errors
),
per_doc AS (
    SELECT ref_header_id AS doc_id, count(DISTINCT ref_detail_id) AS failing_lines, count(*) AS error_rows
    FROM errors
    GROUP BY ref_header_id
),
numbers AS (
    SELECT doc_id, document_no FROM $sales_document_numbers AS s
    UNION ALL
    SELECT doc_id, document_no FROM $return_document_numbers AS r
)
SELECT d.doc_id, d.doc_kind, d.doc_no, n.document_no, p.failing_lines, p.error_rows, f.log_msg AS first_log_msg
FROM per_doc p
JOIN store_document d ON d.doc_id = p.doc_id
JOIN ranked f ON f.ref_header_id = p.doc_id AND f.rn = 1
LEFT JOIN numbers n ON n.doc_id = d.doc_id
WHERE NOT EXISTS (SELECT 1 FROM item_ledger l WHERE l.entry_type = 1 AND l.document_no = n.document_no)
