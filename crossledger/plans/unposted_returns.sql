WITH lines AS (
    SELECT doc_id, doc_no, closed_at, l.line_id AS line_id, l.return_type AS return_type,
           l.created_at AS created_at
    FROM (SELECT doc_id, doc_no, closed_at, unnest(lines) AS l FROM store_document
          WHERE lower(rtrim(doc_kind)) = 'cr')
    WHERE lower(rtrim(l.return_type)) IN ('salesreconcile', 'refund', 'exchange')
      AND l.created_at BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
),
pairs AS (
    SELECT li.*, e.log_id, e.log_msg, e.log_status
    FROM lines li
    JOIN integration_log e ON e.ref_header_id = li.doc_id AND e.ref_detail_id = li.line_id
    WHERE lower(rtrim(e.log_status)) = 'e' 
)
SELECT p.log_id, p.log_msg, p.doc_no AS return_no, n.document_no, 'Not Posted' AS posting_status,
       p.closed_at, p.return_type, p.created_at, p.log_status
FROM pairs p
JOIN $return_document_numbers AS n ON n.doc_id = p.doc_id
WHERE NOT EXISTS (SELECT 1 FROM item_ledger l WHERE l.entry_type = 1 AND l.document_no = n.document_no)
