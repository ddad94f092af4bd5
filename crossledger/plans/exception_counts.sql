SELECT 'stock_shortages' AS report, (SELECT count(*) FROM $stock_shortages AS report_rows) AS row_count
UNION ALL
SELECT 'monthly_shortages' AS report, (SELECT count(*) FROM $monthly_shortages AS report_rows) AS row_count
UNION ALL
SELECT 'replenishment_create_errors' AS report, (SELECT count(*) FROM $replenishment_create_errors AS report_rows) AS row_count
UNION ALL
SELECT 'replenishment_missing_transfer' AS report, (SELECT count(*) FROM $replenishment_missing_transfer AS report_rows) AS row_count
UNION ALL
SELECT 'transfer_create_errors' AS report, (SELECT count(*) FROM $transfer_create_errors AS report_rows) AS row_count
UNION ALL
SELECT 'replenishment_posting_errors' AS report, (SELECT count(*) FROM $replenishment_posting_errors AS report_rows) AS row_count
UNION ALL
SELECT 'transfer_posting_errors' AS report, (SELECT count(*) FROM $transfer_posting_errors AS report_rows) AS row_count
UNION ALL
SELECT 'unposted_sales' AS report, (SELECT count(*) FROM $unposted_sales AS report_rows) AS row_count
UNION ALL
SELECT 'delivery_delays' AS report, (SELECT count(*) FROM $delivery_delays AS report_rows) AS row_count
UNION ALL
SELECT 'unposted_returns' AS report, (SELECT count(*) FROM $unposted_returns AS report_rows) AS row_count
UNION ALL
SELECT 'stock_count_adjustments' AS report, (SELECT count(*) FROM $stock_count_adjustments AS report_rows) AS row_count
UNION ALL
SELECT 'replenishment_status' AS report, (SELECT count(*) FROM $replenishment_status AS report_rows) AS row_count
UNION ALL
SELECT 'transfer_status' AS report, (SELECT count(*) FROM $transfer_status AS report_rows) AS row_count
