WITH entries AS (
    SELECT h.replen_id, h.replen_no, h.counter_code, h.replen_status, h.created_at,
           unnest(h.details) AS d, unnest(range(len(h.details))) AS entry_pos
    FROM replen_order h
    WHERE h.created_at BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
      AND lower(rtrim(h.replen_status)) = 'wmsshipped'
),
shipped AS (
    SELECT replen_id, replen_no, counter_code, replen_status, created_at, entry_pos,
           d.wms_order_key AS wms_order_key, d.wms_status AS wms_status, d.erp_transfer_no AS erp_transfer_no
    FROM entries
    WHERE lower(rtrim(d.wms_status)) = 'shipped complete'
),
errors AS (
    SELECT * FROM integration_log
    WHERE lower(rtrim(log_type)) = lower('ws_CA_TODc2Counter')
      AND lower(rtrim(log_status)) = 'e' AND log_msg IS NOT NULL
),
pairs AS (
    SELECT s.*, e.log_id, e.log_msg,
           row_number() OVER (PARTITION BY s.wms_order_key
                              ORDER BY s.created_at DESC NULLS LAST, s.replen_id DESC, e.log_id DESC, s.entry_pos) AS rn
    FROM shipped s
    JOIN errors e ON lower(rtrim(s.wms_order_key)) = lower(rtrim(e.wms_order_key))
)
SELECT log_msg AS error_msg, created_at, replen_no, counter_code AS ship_to_counter, replen_status,
       erp_transfer_no,
       CASE WHEN erp_transfer_no IS NOT NULL AND trim(erp_transfer_no) <> '' THEN 'OK' ELSE 'Not OK' END
           AS creation_status,
       wms_order_key, wms_status
FROM pairs
WHERE rn = 1
