SELECT *
FROM $replenishment_create_errors AS created
WHERE erp_transfer_no IS NULL OR regexp_full_match(erp_transfer_no, '${ws}*')
