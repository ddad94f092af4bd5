SELECT transfer_no, item_no, from_code, to_code,
       strftime(min(posting_date), '%Y-%m-%d') AS posting_date,
       max(ext_doc_no) AS ext_doc_no, max(ext_doc_no_2) AS ext_doc_no_2,
       CAST(sum(transfer_qty) AS DECIMAL(18, 5)) AS transfer_qty,
       CAST(sum(balance_to_reserve) AS DECIMAL(18, 5)) AS balance_to_reserve
FROM $reservation_ledger AS ledger
WHERE reservation_source = 'YetReserved' AND balance_to_reserve > 0
GROUP BY transfer_no, item_no, from_code, to_code
ORDER BY transfer_no, item_no, from_code, to_code
