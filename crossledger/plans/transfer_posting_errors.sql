WITH transfers AS (
    SELECT transfer_no,
           CASE status WHEN 0 THEN 'Open' WHEN 1 THEN 'Released' ELSE CAST(status AS VARCHAR) END AS status,
           upper(regexp_replace(ext_doc_no, '^${ws}+|${ws}+$$', '', 'g')) AS ext_doc_no,
           from_code, to_code, posting_date
    FROM transfer_doc
    WHERE status IN (0, 1)
      AND posting_date BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
),
loads AS (
    SELECT * FROM truck_load
    WHERE lower(rtrim(source_from)) = 'to' AND unload_closed_at IS NOT NULL
      AND created_at BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
),
errors AS (
    SELECT * FROM integration_log
    WHERE lower(rtrim(log_status)) = 'e'
      AND lower(rtrim(log_type)) IN (lower('ws_CA_PostTO-TO(PostShip)'), lower('ws_CA_PostTO-TO(PostReceipt)'))
),
pairs AS (
    SELECT DISTINCT l.truck_load_id, e.log_id, e.log_type, e.log_msg
    FROM loads l
    JOIN errors e
      ON lower(rtrim(e.wms_order_key)) = lower(rtrim(l.to_no)) OR e.ref_header_id = l.truck_load_id
),
ship AS (
    SELECT truck_load_id, log_msg FROM pairs WHERE lower(rtrim(log_type)) = lower('ws_CA_PostTO-TO(PostShip)')
),
receipt AS (
    SELECT truck_load_id, log_msg FROM pairs WHERE lower(rtrim(log_type)) = lower('ws_CA_PostTO-TO(PostReceipt)')
),
loads_with_errors AS (
    SELECT s.log_msg AS ship_error_msg, r.log_msg AS receipt_error_msg, l.to_no,
           upper(regexp_replace(l.host_header_no, '^${ws}+|${ws}+$$', '', 'g')) AS host_header_no,
           l.load_status, l.unload_closed_at, l.created_at
    FROM loads l
    LEFT JOIN ship s ON s.truck_load_id = l.truck_load_id
    LEFT JOIN receipt r ON r.truck_load_id = l.truck_load_id
    WHERE s.truck_load_id IS NOT NULL OR r.truck_load_id IS NOT NULL
),
posted AS (
    SELECT upper(regexp_replace(ext_doc_no, '^${ws}+|${ws}+$$', '', 'g')) AS k, lower(rtrim(doc_kind)) AS kind
    FROM posted_transfer
    WHERE posting_date BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
),
joined AS (
    SELECT e.ship_error_msg, e.receipt_error_msg, x.transfer_no, x.status, x.ext_doc_no, x.from_code,
           x.to_code, x.posting_date, e.to_no, e.host_header_no, e.load_status, e.unload_closed_at,
           e.created_at,
           EXISTS (SELECT 1 FROM posted p WHERE p.kind = 'shipment' AND p.k = x.ext_doc_no) AS is_posted_shipment,
           EXISTS (SELECT 1 FROM posted p WHERE p.kind = 'receipt' AND p.k = x.ext_doc_no) AS is_posted_receipt
    FROM transfers x
    JOIN loads_with_errors e ON x.ext_doc_no = e.host_header_no
)
SELECT DISTINCT *, is_posted_shipment AND is_posted_receipt AS is_fully_posted
FROM joined
