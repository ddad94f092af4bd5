WITH lines AS (
    SELECT count_id, counter_code, confirmed_at, unnest(lines) AS l FROM stock_count WHERE confirmed_at IS NOT NULL
), counts AS (
    SELECT count_id, l.sku AS sku, counter_code, confirmed_at, sum(l.system_qty) AS ops_qty, sum(l.qty_counted) AS counted_qty
    FROM lines GROUP BY ALL
), stock AS (
    SELECT *, coalesce((
        SELECT sum(quantity) FROM item_ledger i
        WHERE i.item_no = c.sku AND i.location_code = c.counter_code AND i.posting_date <= c.confirmed_at
    ), 0) AS erp_qty
    FROM counts c
)
SELECT *, ops_qty - erp_qty AS difference FROM stock
