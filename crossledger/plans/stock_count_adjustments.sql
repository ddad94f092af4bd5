WITH count_lines AS (
    SELECT c.counter_code, c.count_name, c.confirmed_at, unnest(c.lines, recursive := true)
    FROM stock_count c
    WHERE lower(rtrim(c.count_type)) = 'fst'
      AND c.confirmed_at BETWEEN TIMESTAMP '$start 00:00:00' AND TIMESTAMP '$end 00:00:00'
),
adjustments AS (
    SELECT counter_code AS adj_counter, sku AS adj_sku, quantity AS adjustment_qty, adjusted_at
    FROM stock_adjustment
    WHERE lower(rtrim(source_from)) = 'ccadj'
),
paired AS (
    SELECT l.*, a.adjustment_qty, a.adjusted_at
    FROM count_lines l
    JOIN adjustments a
      ON lower(rtrim(l.counter_code)) = lower(rtrim(a.adj_counter))
     AND lower(rtrim(l.sku)) = lower(rtrim(a.adj_sku))
     AND a.adjusted_at = CAST(last_day(CAST(l.confirmed_at AS DATE) - INTERVAL 1 MONTH) AS TIMESTAMP)
)
SELECT counter_code, count_name, sku, confirmed_at, adjustment_qty,
       CAST(sum(system_qty) - adjustment_qty AS DECIMAL(18, 5)) AS on_hand_qty,
       CAST(sum(qty_counted) AS DECIMAL(18, 5)) AS total_qty_counted,
       adjusted_at, 'Yes' AS has_adjustment
FROM paired
GROUP BY counter_code, count_name, sku, confirmed_at, qty_adjusted, adjustment_qty, adjusted_at
