WITH entries AS (
    SELECT replen_no, counter_code, created_at, unnest(details) AS d
    FROM replen_order
    WHERE created_at BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
),
orders AS (
    SELECT replen_no, counter_code, created_at, d.wms_order_key AS wms_order_key, d.wms_status AS wms_status
    FROM entries
    WHERE lower(rtrim(d.wms_status)) = 'shipped complete'
),
trucks AS (
    SELECT * FROM truck_load
    WHERE lower(rtrim(source_from)) = 'orp' AND unload_closed_at IS NOT NULL
      AND created_at BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
),
errors AS (
    SELECT * FROM integration_log WHERE lower(rtrim(log_status)) = 'e'
),
ship AS (
    SELECT wms_order_key, log_id, log_msg FROM errors
    WHERE lower(rtrim(log_type)) = lower('ws_CA_PostTO-TO(PostShip)')
),
receipt AS (
    SELECT wms_order_key, log_id, log_msg FROM errors
    WHERE lower(rtrim(log_type)) = lower('ws_CA_PostTO-ORP(PostReceipt)')
),
trucks_with_errors AS (
    SELECT t.to_no, t.load_status, t.unload_closed_at,
           s.log_msg AS ship_error_msg, r.log_msg AS receipt_error_msg
    FROM trucks t
    LEFT JOIN ship s ON lower(rtrim(s.wms_order_key)) = lower(rtrim(t.to_no))
    LEFT JOIN receipt r ON lower(rtrim(r.wms_order_key)) = lower(rtrim(t.to_no))
    WHERE s.log_id IS NOT NULL OR r.log_id IS NOT NULL
),
joined AS (
    SELECT e.ship_error_msg, e.receipt_error_msg, o.replen_no, o.counter_code, o.created_at,
           lower(regexp_replace(o.wms_order_key, '^${ws}+|${ws}+$$', '', 'g')) AS wms_order_key,
           o.wms_status, e.load_status, e.unload_closed_at
    FROM orders o
    JOIN trucks_with_errors e
      ON lower(regexp_replace(o.wms_order_key, '^${ws}+|${ws}+$$', '', 'g'))
       = lower(regexp_replace(e.to_no, '^${ws}+|${ws}+$$', '', 'g'))
),
posted AS (
    SELECT DISTINCT lower(regexp_replace(ext_doc_no, '^${ws}+|${ws}+$$', '', 'g')) AS k
    FROM posted_transfer
    WHERE lower(rtrim(doc_kind)) = 'receipt' AND ext_doc_no IS NOT NULL
      AND posting_date BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
)
SELECT DISTINCT j.*, p.k IS NOT NULL AS is_posted_receipt
FROM joined j
LEFT JOIN posted p ON p.k = j.wms_order_key
