WITH loads AS (
    SELECT * FROM truck_load WHERE lower(rtrim(source_from)) = 'to'
),
errors AS (
    SELECT * FROM integration_log
    WHERE lower(rtrim(log_status)) = 'e'
      AND lower(rtrim(log_type)) IN (lower('ws_CA_PostTO-TO(PostShip)'), lower('ws_CA_PostTO-TO(PostReceipt)'))
),
pairs AS (
    SELECT l.truck_load_id, e.log_id, e.log_type,
           bool_or(coalesce(lower(rtrim(e.wms_order_key)) = lower(rtrim(l.to_no)), false)) AS by_key,
           bool_or(coalesce(e.ref_header_id = l.truck_load_id, false)) AS by_id
    FROM loads l
    JOIN errors e
      ON lower(rtrim(e.wms_order_key)) = lower(rtrim(l.to_no)) OR e.ref_header_id = l.truck_load_id
    GROUP BY l.truck_load_id, e.log_id, e.log_type
)
SELECT truck_load_id, log_id, log_type,
       CASE WHEN by_key AND by_id THEN 'both' WHEN by_key THEN 'key' ELSE 'id' END AS matched_by
FROM pairs
