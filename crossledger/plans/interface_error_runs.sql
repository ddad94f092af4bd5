WITH numbered AS (
    SELECT *, lower(rtrim(log_type)) AS interface, lower(rtrim(log_status)) IS NOT DISTINCT FROM 'e' AS failed,
           row_number() OVER (PARTITION BY lower(rtrim(log_type)) ORDER BY created_at, log_id) AS place,
           row_number() OVER (PARTITION BY lower(rtrim(log_type)), lower(rtrim(log_status)) IS NOT DISTINCT FROM 'e'
                              ORDER BY created_at, log_id) AS place_of_kind
    FROM integration_log
), runs AS (
    SELECT interface, min(place) AS first_place, max(place) AS last_place, count(*) AS error_rows,
           count(DISTINCT (coalesce('=' || wms_order_key, ''), coalesce(ref_header_id, -1), coalesce(ref_detail_id, -1))) AS documents
    FROM numbered WHERE failed GROUP BY interface, place - place_of_kind
)
SELECT f.log_id AS first_log_id, f.log_type, f.created_at AS started_at, l.created_at AS last_error_at,
       n.created_at AS recovered_at, r.error_rows, r.documents
FROM runs r
JOIN numbered f ON f.interface = r.interface AND f.place = r.first_place
JOIN numbered l ON l.interface = r.interface AND l.place = r.last_place
LEFT JOIN numbered n ON n.interface = r.interface AND n.place = r.last_place + 1
