SELECT CAST(row_number() OVER (ORDER BY transfer_no, item_no, from_code, to_code) AS BIGINT) AS row_no, *
FROM $stock_shortages AS shortages
