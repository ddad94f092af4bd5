WITH updated AS (
    SELECT * FROM item_ledger ANTI JOIN ledger_delta USING (entry_no)
    UNION ALL BY NAME
    SELECT DISTINCT * FROM ledger_delta
)
SELECT item_no, location_code, CAST(sum(remaining_qty) AS DECIMAL(18, 5)) AS remaining_qty
FROM updated
WHERE entry_type IN (0, 1, 2, 4) AND remaining_qty > 0
GROUP BY item_no, location_code
