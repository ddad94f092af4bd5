SELECT truck_load_id, source_from, load_closed_at, unload_closed_at,
       CASE WHEN unload_closed_at IS NULL THEN 'New' ELSE 'Closed' END AS unload_status,
       CAST(((epoch_us(unload_closed_at) - epoch_us(load_closed_at)) - ((((epoch_us(unload_closed_at) - epoch_us(load_closed_at)) % 86400000000) + 86400000000) % 86400000000)) // 86400000000 AS INTEGER) AS days,
       CAST(((((epoch_us(unload_closed_at) - epoch_us(load_closed_at)) % 86400000000) + 86400000000) % 86400000000) // 3600000000 AS INTEGER) AS hours,
       CAST(((((epoch_us(unload_closed_at) - epoch_us(load_closed_at)) % 3600000000) + 3600000000) % 3600000000) // 60000000 AS INTEGER) AS minutes
FROM truck_load
