SELECT s.doc_id, s.doc_no, s.document_no,
       EXISTS (SELECT 1 FROM item_ledger l WHERE l.entry_type = 1 AND l.document_no = s.document_no) AS is_posted
FROM $return_document_numbers AS s
