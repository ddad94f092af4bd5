WITH entries AS (
    SELECT replen_id, created_at, unnest(details).wms_order_key AS k FROM replen_order
), ordered AS (
    SELECT DISTINCT lower(regexp_replace(k, '^${ws}+|${ws}+$$', '', 'g')) AS wms_order_key, replen_id, created_at
    FROM entries
), steps AS (
    SELECT wms_order_key, 1 AS place, 'ordered' AS step, replen_id::VARCHAR AS source_id, created_at AS happened_at FROM ordered
    UNION ALL SELECT lower(regexp_replace(to_no, '^${ws}+|${ws}+$$', '', 'g')), 2, 'loaded', truck_load_id::VARCHAR, load_closed_at FROM truck_load
    UNION ALL SELECT lower(regexp_replace(to_no, '^${ws}+|${ws}+$$', '', 'g')), 3, 'unloaded', truck_load_id::VARCHAR, unload_closed_at FROM truck_load
    UNION ALL SELECT lower(regexp_replace(ext_doc_no, '^${ws}+|${ws}+$$', '', 'g')), 4, 'shipped', posted_no, posting_date FROM posted_transfer WHERE lower(rtrim(doc_kind)) = 'shipment'
    UNION ALL SELECT lower(regexp_replace(ext_doc_no, '^${ws}+|${ws}+$$', '', 'g')), 5, 'posted', posted_no, posting_date FROM posted_transfer WHERE lower(rtrim(doc_kind)) = 'receipt'
    UNION ALL SELECT lower(regexp_replace(wms_order_no, '^${ws}+|${ws}+$$', '', 'g')), 6, 'received', receipt_id::VARCHAR, closed_at FROM goods_receipt
    UNION ALL SELECT lower(regexp_replace(wms_order_key, '^${ws}+|${ws}+$$', '', 'g')), 7, 'failed', log_id::VARCHAR, created_at FROM integration_log WHERE lower(rtrim(log_status)) = 'e'
), numbered AS (
    SELECT *, row_number() OVER w AS step_no, lag(happened_at) OVER w AS previous
    FROM steps
    WHERE happened_at IS NOT NULL AND wms_order_key <> '' AND wms_order_key IN (SELECT wms_order_key FROM ordered)
    WINDOW w AS (PARTITION BY wms_order_key ORDER BY happened_at, place, source_id)
)
SELECT wms_order_key, step_no, step, source_id, happened_at,
       (epoch_us(happened_at) - epoch_us(previous)) // 60000000 AS waited_minutes
FROM numbered
