SELECT doc_id, doc_no,
       CASE WHEN starts_with(doc_no, 'SO_') AND len(string_split(substr(doc_no, 4), '_')) = 3
            THEN string_split(substr(doc_no, 4), '_')[1]
                 || regexp_replace(string_split(substr(doc_no, 4), '_')[2], '^20', '')
                 || string_split(substr(doc_no, 4), '_')[3]
       END AS document_no
FROM store_document
WHERE lower(rtrim(doc_kind)) = 'so'
