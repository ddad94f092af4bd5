WITH headers AS (
    SELECT *
    FROM transfer_doc
    WHERE status = 0
      AND lower(rtrim(created_by)) = lower(rtrim('$account'))
      AND (ext_doc_no_2 IS NULL OR NOT starts_with(ext_doc_no_2, 'E_'))
),
lines AS (
    SELECT transfer_no, from_code, to_code, created_by_ws, posting_date, ext_doc_no, ext_doc_no_2,
           unnest(lines) AS line, unnest(range(len(lines))) AS line_pos
    FROM headers
),
stock AS (
    SELECT lower(rtrim(item_no)) AS item_no, lower(rtrim(location_code)) AS location_code, sum(remaining_qty) AS remaining_qty
    FROM item_ledger
    WHERE entry_type IN (0, 1, 2, 4) AND remaining_qty > 0
    GROUP BY ALL
),
reservations AS (
    SELECT * FROM reservation WHERE source_id IS NOT NULL AND trim(source_id) <> ''
),
joined AS (
    SELECT l.transfer_no, l.from_code, l.to_code, l.created_by_ws, l.posting_date, l.ext_doc_no,
           l.ext_doc_no_2, l.line.item_no AS item_no, l.line.line_no AS line_no,
           l.line.outstanding_qty AS transfer_qty, l.line_pos,
           CAST(coalesce(s.remaining_qty, 0) AS DECIMAL(18, 5)) AS initial_stock,
           r.reservation_id, r.quantity AS reserved_qty, r.source_id, r.source_line_no, r.positive
    FROM lines l
    LEFT JOIN stock s ON lower(rtrim(l.line.item_no)) = s.item_no AND lower(rtrim(l.from_code)) = s.location_code
    LEFT JOIN reservations r ON lower(rtrim(l.transfer_no)) = lower(rtrim(r.source_id)) AND l.line.line_no = r.source_line_no
),
running AS (
    SELECT *,
        CAST(transfer_qty - sum(abs(coalesce(reserved_qty, 0))) OVER (
            PARTITION BY lower(rtrim(transfer_no)), lower(rtrim(item_no)), line_no
            ORDER BY reservation_id NULLS FIRST, line_pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18, 5)) AS unreserved_qty,
        CAST(initial_stock + sum(coalesce(reserved_qty, 0)) OVER (
            PARTITION BY lower(rtrim(item_no)), lower(rtrim(from_code))
            ORDER BY posting_date, transfer_no, line_no, reservation_id NULLS FIRST, line_pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18, 5)) AS available_qty
    FROM joined
)
SELECT transfer_no, from_code, to_code, created_by_ws, 'Open' AS status, posting_date, ext_doc_no,
       ext_doc_no_2, item_no, line_no, transfer_qty, reservation_id, reserved_qty, unreserved_qty,
       initial_stock, available_qty,
       CAST(CASE WHEN available_qty = 0 THEN unreserved_qty ELSE 0 END AS DECIMAL(18, 5)) AS balance_to_reserve,
       source_id, source_line_no,
       CASE WHEN positive = 0 THEN 'From ILE (Available Stock)'
            WHEN positive = 1 THEN 'From Pending Transfer Order'
            ELSE 'YetReserved' END AS reservation_source
FROM running
WHERE posting_date BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
