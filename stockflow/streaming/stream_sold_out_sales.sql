-- uses: clean_sales_rows, daily_stock_snapshots
SELECT
    date, store_id, sku_id,
    coalesce(sum(units_sold), 0) AS units_sold,
    sum(greatest(true_demand_units - units_sold, 0)) FILTER (true_demand_units - units_sold IS NOT NULL) AS unmet_units
FROM clean_sales_rows JOIN daily_stock_snapshots USING (date, store_id, sku_id)
WHERE on_hand_close = 0
GROUP BY date, store_id, sku_id
