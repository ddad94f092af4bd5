WITH posted AS (
    SELECT upper(regexp_replace(ext_doc_no, '^${ws}+|${ws}+$$', '', 'g')) AS k,
           count(*) FILTER (WHERE lower(rtrim(doc_kind)) = 'shipment') AS shipments,
           count(*) FILTER (WHERE lower(rtrim(doc_kind)) = 'receipt') AS receipts
    FROM posted_transfer
    WHERE ext_doc_no IS NOT NULL
    GROUP BY 1
)
SELECT t.transfer_no, upper(regexp_replace(t.ext_doc_no, '^${ws}+|${ws}+$$', '', 'g')) AS key_norm,
       coalesce(p.shipments, 0) AS shipments, coalesce(p.receipts, 0) AS receipts,
       coalesce(p.shipments, 0) > 0 AS is_posted_shipment,
       coalesce(p.receipts, 0) > 0 AS is_posted_receipt,
       coalesce(p.shipments, 0) > 0 AND coalesce(p.receipts, 0) > 0 AS is_fully_posted
FROM transfer_doc t
LEFT JOIN posted p ON p.k = upper(regexp_replace(t.ext_doc_no, '^${ws}+|${ws}+$$', '', 'g'))
