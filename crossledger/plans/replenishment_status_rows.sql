WITH entries AS (
    SELECT replen_id, replen_no, counter_code, created_at, modified_at,
           unnest(details) AS d, unnest(range(len(details))) AS entry_pos
    FROM replen_order
    WHERE created_at BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
),
shipped AS (
    SELECT *, d.wms_order_key AS wms_order_key, d.wms_status AS wms_status
    FROM entries
    WHERE lower(rtrim(d.wms_status)) = 'shipped complete'
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY replen_no, wms_order_key
                                     ORDER BY modified_at DESC NULLS LAST, replen_id DESC, entry_pos) AS rn
        FROM shipped)
    WHERE rn = 1
),
receipts AS (
    SELECT wms_order_no, receipt_status, dd.receive_closed_at AS receive_closed_at
    FROM (SELECT wms_order_no, receipt_status, unnest(details) AS dd FROM goods_receipt)
),
posted AS (
    SELECT transfer_no, ext_doc_no FROM posted_transfer WHERE lower(rtrim(doc_kind)) = 'receipt'
),
joined AS (
    SELECT o.replen_no, o.counter_code, o.created_at, o.wms_order_key, o.wms_status, t.load_status,
           t.unload_closed_at,
           CASE WHEN t.unload_closed_at IS NOT NULL THEN 'Closed' ELSE 'Open' END AS unload_status,
           r.receipt_status, r.receive_closed_at, p.transfer_no, p.ext_doc_no,
           CASE WHEN p.ext_doc_no IS NOT NULL THEN 'TRUE' ELSE 'FALSE' END AS posted_receipt
    FROM latest o
    JOIN truck_load t ON starts_with(t.to_no, '0000') AND lower(rtrim(t.to_no)) = lower(rtrim(o.wms_order_key))
    LEFT JOIN receipts r ON lower(rtrim(r.wms_order_no)) = lower(rtrim(o.wms_order_key))
    LEFT JOIN posted p ON p.ext_doc_no = o.wms_order_key
)
SELECT CASE WHEN unload_status = 'Closed' AND receipt_status = 'Closed' THEN 'Completed'
            WHEN receipt_status = 'Received'
                 THEN 'There are Variance in Receiving - Require to Confirm Receipt Manually in Portal'
            WHEN unload_status = 'Open' AND receipt_status = 'New'
                 THEN 'TruckUnload must be Closed and Receiving must be Closed'
            WHEN unload_status = 'Closed' AND receipt_status = 'New' THEN 'Receiving must be Closed'
            WHEN posted_receipt = 'FALSE' THEN 'TruckUnload must be Closed'
            ELSE '' END AS action,
       replen_no, counter_code, created_at, wms_order_key, wms_status, load_status, unload_closed_at,
       unload_status, receipt_status, receive_closed_at, transfer_no, ext_doc_no, posted_receipt
FROM joined
