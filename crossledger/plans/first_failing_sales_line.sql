WITH lines AS (
    SELECT doc_id, l.line_id AS line_id
    FROM (SELECT doc_id, unnest(lines) AS l FROM store_document WHERE lower(rtrim(doc_kind)) = 'so')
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
),
counts AS (
    SELECT ref_header_id, count(DISTINCT ref_detail_id) AS failing_lines, count(*) AS error_rows
    FROM errors
    GROUP BY ref_header_id
)
SELECT r.ref_header_id AS doc_id, r.ref_detail_id AS line_id, r.log_id, r.log_msg,
       c.failing_lines, c.error_rows
FROM ranked r
JOIN counts c USING (ref_header_id)
WHERE r.rn = 1
