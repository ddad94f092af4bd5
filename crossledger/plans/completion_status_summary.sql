SELECT completion_status, count(*) AS rows
FROM $transfer_status_rows AS status_rows
GROUP BY completion_status
