SELECT strftime(date_trunc('month', posting_date), '%Y-%m-%d') AS posting_month,
       item_no, from_code AS location_code, ext_doc_no, ext_doc_no_2,
       CAST(sum(balance_to_reserve) AS DECIMAL(18, 5)) AS balance_to_reserve
FROM $reservation_ledger AS ledger
WHERE reservation_source = 'YetReserved' AND balance_to_reserve > 0
  AND posting_date IS NOT NULL AND item_no IS NOT NULL AND from_code IS NOT NULL
  AND ext_doc_no IS NOT NULL AND ext_doc_no_2 IS NOT NULL
GROUP BY ALL
