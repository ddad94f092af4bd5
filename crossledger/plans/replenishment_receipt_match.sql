WITH entries AS (
    SELECT unnest(details) AS d FROM replen_order
),
keys AS (
    SELECT DISTINCT lower(regexp_replace(d.wms_order_key, '^${ws}+|${ws}+$$', '', 'g')) AS wms_order_key
    FROM entries
    WHERE lower(rtrim(d.wms_status)) = 'shipped complete' AND d.wms_order_key IS NOT NULL
),
receipts AS (
    SELECT lower(regexp_replace(ext_doc_no, '^${ws}+|${ws}+$$', '', 'g')) AS k, count(*) AS n,
           min(posting_date) AS first_posting_date, max(posting_date) AS last_posting_date
    FROM posted_transfer
    WHERE lower(rtrim(doc_kind)) = 'receipt' AND ext_doc_no IS NOT NULL
    GROUP BY 1
)
SELECT k.wms_order_key, coalesce(r.n, 0) AS posted_receipts, r.first_posting_date, r.last_posting_date
FROM keys k
LEFT JOIN receipts r ON r.k = k.wms_order_key
