SELECT 'replenishment_create_errors' AS report, ship_to_counter AS counter_code, count(*) AS row_count FROM $replenishment_create_errors AS report_rows GROUP BY ship_to_counter
UNION ALL
SELECT 'transfer_create_errors' AS report, from_counter AS counter_code, count(*) AS row_count FROM $transfer_create_errors AS report_rows GROUP BY from_counter
UNION ALL
SELECT 'replenishment_posting_errors' AS report, counter_code AS counter_code, count(*) AS row_count FROM $replenishment_posting_errors AS report_rows GROUP BY counter_code
UNION ALL
SELECT 'delivery_delays' AS report, counter_code AS counter_code, count(*) AS row_count FROM $delivery_delays AS report_rows GROUP BY counter_code
UNION ALL
SELECT 'stock_count_adjustments' AS report, counter_code AS counter_code, count(*) AS row_count FROM $stock_count_adjustments AS report_rows GROUP BY counter_code
UNION ALL
SELECT 'replenishment_status' AS report, counter_code AS counter_code, count(*) AS row_count FROM $replenishment_status AS report_rows GROUP BY counter_code
