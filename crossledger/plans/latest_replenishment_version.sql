WITH entries AS (
    SELECT replen_id, replen_no, counter_code, replen_status, created_at, modified_at,
           unnest(details) AS d, unnest(range(len(details))) AS entry_pos
    FROM replen_order
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY replen_no, d.wms_order_key
                                 ORDER BY modified_at DESC NULLS LAST, replen_id DESC, entry_pos) AS rn
    FROM entries
)
SELECT replen_no, d.wms_order_key AS wms_order_key, replen_id, modified_at, created_at, counter_code,
       replen_status, d.wms_status AS wms_status, d.erp_transfer_no AS erp_transfer_no
FROM ranked
WHERE rn = 1
