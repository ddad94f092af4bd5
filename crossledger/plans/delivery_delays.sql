WITH loads AS (
    SELECT * FROM truck_load
    WHERE lower(rtrim(source_from)) = 'orp' AND load_closed_at BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
),
joined AS (
    SELECT l.truck_load_id, r.receipt_id, r.counter_code, r.ship_from_code, l.to_no, r.receipt_no,
           l.load_closed_at, l.unload_closed_at, r.closed_at AS receipt_closed_at,
           epoch_us(l.unload_closed_at) - epoch_us(l.load_closed_at) AS u_unload,
           epoch_us(r.closed_at) - epoch_us(l.unload_closed_at) AS u_receipt
    FROM loads l
    LEFT JOIN goods_receipt r ON lower(rtrim(r.receipt_no)) = lower(rtrim(l.to_no))
)
SELECT truck_load_id, receipt_id, counter_code, ship_from_code, to_no, receipt_no, load_closed_at,
       unload_closed_at, receipt_closed_at,
       CASE WHEN unload_closed_at IS NULL THEN 'New' ELSE 'Closed' END AS unload_status,
       CASE WHEN receipt_closed_at IS NULL THEN 'New' ELSE 'Closed' END AS receipt_status,
       CAST(((u_unload) - ((((u_unload) % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS INTEGER) AS unload_days,
       CAST(((((u_unload) % 86400000000) + 86400000000) % 86400000000) // 3600000000 AS INTEGER) AS unload_hours,
       CAST(((((u_unload) % 3600000000) + 3600000000) % 3600000000) // 60000000 AS INTEGER) AS unload_minutes,
       CAST(((u_receipt) - ((((u_receipt) % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS INTEGER) AS receipt_days,
       CAST(((((u_receipt) % 86400000000) + 86400000000) % 86400000000) // 3600000000 AS INTEGER) AS receipt_hours,
       CAST(((((u_receipt) % 3600000000) + 3600000000) % 3600000000) // 60000000 AS INTEGER) AS receipt_minutes
FROM joined
