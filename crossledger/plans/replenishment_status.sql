SELECT * FROM $replenishment_status_rows AS status_rows WHERE action <> 'Completed'
