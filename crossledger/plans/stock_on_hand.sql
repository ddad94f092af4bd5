SELECT item_no, location_code, CAST(sum(remaining_qty) AS DECIMAL(18, 5)) AS remaining_qty
FROM item_ledger
WHERE entry_type IN (0, 1, 2, 4) AND remaining_qty > 0
GROUP BY item_no, location_code
