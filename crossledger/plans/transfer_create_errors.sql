WITH loads AS (
    SELECT * FROM truck_load
    WHERE lower(rtrim(source_from)) = 'to' AND lower(rtrim(load_status)) = 'closed'
      AND created_at BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
      AND (erp_transfer_no IS NULL OR trim(erp_transfer_no) = '')
),
errors AS (
    SELECT * FROM integration_log WHERE lower(rtrim(log_status)) = 'e'
),
dc AS (
    SELECT ref_header_id, log_msg FROM errors WHERE lower(rtrim(log_type)) = lower('ws_CA_TOCounter2DC')
),
counter AS (
    SELECT ref_header_id, log_msg FROM errors WHERE lower(rtrim(log_type)) = lower('ws_CA_TOCount2Count')
)
SELECT coalesce(dc.log_msg, '') AS dc_error_msg, coalesce(counter.log_msg, '') AS counter_error_msg,
       l.load_status, l.counter_code AS from_counter, o.ship_to_code, l.to_no, l.host_header_no,
       l.created_at, l.erp_transfer_no,
       CASE WHEN starts_with(l.erp_transfer_no, 'EDTO') THEN 'OK' ELSE 'Failed' END AS creation_status,
       o.cross_dock, o.purpose_code
FROM loads l
LEFT JOIN dc ON dc.ref_header_id = l.truck_load_id
LEFT JOIN counter ON counter.ref_header_id = l.truck_load_id
LEFT JOIN transfer_order o ON lower(rtrim(o.to_no)) = lower(rtrim(l.to_no))
