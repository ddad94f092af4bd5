SELECT action, count(*) AS rows FROM $replenishment_status_rows AS status_rows GROUP BY action
