SELECT * FROM $transfer_status_rows AS status_rows WHERE completion_status <> 'TOCompleted'
