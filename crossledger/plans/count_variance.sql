WITH count_lines AS (
    SELECT c.count_id, c.counter_code, c.count_type, c.confirmed_at, unnest(c.lines, recursive := true)
    FROM stock_count c
)
SELECT count_id, sku, max(counter_code) AS counter_code, max(count_type) AS count_type,
       max(confirmed_at) AS confirmed_at, count(*) AS bins,
       CAST(sum(system_qty) AS DECIMAL(18, 5)) AS system_qty,
       CAST(sum(qty_counted) AS DECIMAL(18, 5)) AS qty_counted,
       CAST(sum(qty_adjusted) AS DECIMAL(18, 5)) AS qty_adjusted,
       CAST(sum(qty_counted) - sum(system_qty) AS DECIMAL(18, 5)) AS variance
FROM count_lines
GROUP BY count_id, sku
