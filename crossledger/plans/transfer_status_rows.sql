WITH pairs AS (
    SELECT o.to_no, o.to_status, l.load_status, l.load_closed_at, l.unload_closed_at, l.host_header_no
    FROM transfer_order o
    JOIN truck_load l ON lower(rtrim(o.to_no)) = lower(rtrim(l.to_no))
    WHERE lower(rtrim(l.source_from)) = 'to' AND l.created_at BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
),
shipments AS (
    SELECT ext_doc_no, ext_doc_no_2 FROM posted_transfer
    WHERE lower(rtrim(doc_kind)) = 'shipment' AND ext_doc_no IS NOT NULL
),
receipts AS (
    SELECT ext_doc_no FROM posted_transfer WHERE lower(rtrim(doc_kind)) = 'receipt'
),
posted_pairs AS (
    SELECT s.ext_doc_no AS s_ext, s.ext_doc_no_2 AS s_ext2, r.ext_doc_no AS r_ext
    FROM shipments s
    LEFT JOIN receipts r ON lower(rtrim(r.ext_doc_no)) = lower(rtrim(s.ext_doc_no))
),
joined AS (
    SELECT p.*, pp.s_ext, pp.s_ext2, pp.r_ext,
           CASE WHEN p.unload_closed_at IS NOT NULL THEN 'Closed' ELSE 'New' END AS unload_status,
           lower(regexp_replace(p.to_status, '^${ws}+|${ws}+$$', '', 'g')) AS os,
           lower(regexp_replace(p.load_status, '^${ws}+|${ws}+$$', '', 'g')) AS ls,
           CASE WHEN p.unload_closed_at IS NOT NULL THEN 'closed' ELSE 'new' END AS us
    FROM pairs p
    LEFT JOIN posted_pairs pp ON pp.s_ext = p.host_header_no
)
SELECT to_no, to_status, load_status, load_closed_at, unload_closed_at, unload_status,
       s_ext AS shipment_ext_doc_no, s_ext2 AS shipment_ext_doc_no_2,
       CASE WHEN ls = 'invalid' THEN 'TOInvalid'
            ELSE concat_ws('; ',
                           CASE WHEN os = 'new' THEN 'TO need to be Closed' END,
                           CASE WHEN us = 'new' THEN 'TruckUnload need to be Closed' END,
                           CASE WHEN ls = 'new' THEN 'TruckLoad need to be Closed' END) END AS action,
       CASE WHEN ls = 'invalid' THEN 'Invalid'
            WHEN s_ext IS NOT NULL AND r_ext IS NULL THEN 'Receiving yet Done in NAV'
            WHEN s_ext IS NOT NULL AND r_ext IS NOT NULL THEN 'TOCompleted'
            WHEN s_ext IS NULL AND r_ext IS NULL AND ls = 'closed' AND us = 'closed' THEN 'TODeleted(NAV)'
            WHEN os = 'closed' AND ls = 'closed' AND us = 'new' THEN 'Pending TruckUnload to Closed'
            WHEN os = 'new' AND ls = 'new' AND us = 'new' THEN 'TO yet created in NAV'
            WHEN os = 'closed' AND ls = 'new' AND us = 'new' THEN 'Ship & Receiving yet Done in NAV'
            ELSE 'In Progress or Unknown' END AS completion_status
FROM joined
