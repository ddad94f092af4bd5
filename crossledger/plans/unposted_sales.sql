WITH docs AS (
    SELECT * FROM store_document
    WHERE lower(rtrim(doc_kind)) = 'so'
      AND doc_at BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
),
lines AS (
    SELECT doc_id, l.line_id AS line_id FROM (SELECT doc_id, unnest(lines) AS l FROM docs)
),
errors AS (
    SELECT e.*
    FROM integration_log e
    WHERE lower(rtrim(e.log_type)) = 'ws_itemjournal' AND lower(rtrim(e.log_status)) = 'e'
      AND EXISTS (SELECT 1 FROM lines l WHERE l.doc_id = e.ref_header_id AND l.line_id = e.ref_detail_id)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ref_header_id ORDER BY ref_detail_id, log_id) AS rn
    FROM errors
)
SELECT d.doc_id AS sales_id, r.log_msg, d.doc_no AS sales_no, d.sales_type,
       strftime(d.doc_at, '%Y-%m-%d %H:%M:%S') AS sold_at, r.log_status, n.document_no,
       'Not Posted' AS posting_status
FROM docs d
JOIN ranked r ON r.ref_header_id = d.doc_id AND r.rn = 1
JOIN $sales_document_numbers AS n ON n.doc_id = d.doc_id
WHERE NOT EXISTS (SELECT 1 FROM item_ledger l WHERE l.entry_type = 1 AND l.document_no = n.document_no)
