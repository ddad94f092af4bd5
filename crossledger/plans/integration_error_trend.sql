WITH errors AS (
    SELECT lower(rtrim(log_type)) AS log_type, CAST(created_at AS DATE) AS error_day,
           coalesce(nullif(lower(regexp_replace(wms_order_key, '^${ws}+|${ws}+$$', '', 'g')), ''),
                    CAST(ref_header_id AS VARCHAR)) AS document
    FROM integration_log
    WHERE lower(rtrim(log_status)) = 'e'
      AND created_at BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
)
SELECT log_type, error_day, count(*) AS error_rows, count(DISTINCT document) AS documents
FROM errors
GROUP BY log_type, error_day
