WITH entries AS (
    SELECT replen_id, unnest(details) AS d FROM replen_order
),
versions AS (
    SELECT lower(regexp_replace(d.wms_order_key, '^${ws}+|${ws}+$$', '', 'g')) AS k, count(DISTINCT replen_id) AS versions,
           bool_or(d.erp_transfer_no IS NOT NULL AND trim(d.erp_transfer_no) <> '') AS has_erp_transfer
    FROM entries
    WHERE d.wms_order_key IS NOT NULL
    GROUP BY 1
),
loads AS (
    SELECT lower(regexp_replace(to_no, '^${ws}+|${ws}+$$', '', 'g')) AS k, count(*) AS loads, count(unload_closed_at) AS unloaded_loads
    FROM truck_load GROUP BY 1
),
receipts AS (
    SELECT lower(regexp_replace(wms_order_no, '^${ws}+|${ws}+$$', '', 'g')) AS k, count(*) AS receipts,
           count(*) FILTER (WHERE receipt_status = 'Closed') AS closed_receipts
    FROM goods_receipt GROUP BY 1
),
posted AS (
    SELECT lower(regexp_replace(ext_doc_no, '^${ws}+|${ws}+$$', '', 'g')) AS k, count(*) AS posted_receipts
    FROM posted_transfer WHERE lower(rtrim(doc_kind)) = 'receipt' GROUP BY 1
),
errors AS (
    SELECT lower(regexp_replace(wms_order_key, '^${ws}+|${ws}+$$', '', 'g')) AS k, count(*) AS error_rows
    FROM integration_log WHERE lower(rtrim(log_status)) = 'e' GROUP BY 1
)
SELECT v.k AS wms_order_key, v.versions, v.has_erp_transfer, coalesce(l.loads, 0) AS loads,
       coalesce(l.unloaded_loads, 0) AS unloaded_loads, coalesce(r.receipts, 0) AS receipts,
       coalesce(r.closed_receipts, 0) AS closed_receipts, coalesce(p.posted_receipts, 0) AS posted_receipts,
       coalesce(e.error_rows, 0) AS error_rows
FROM versions v
LEFT JOIN loads l ON l.k = v.k
LEFT JOIN receipts r ON r.k = v.k
LEFT JOIN posted p ON p.k = v.k
LEFT JOIN errors e ON e.k = v.k
