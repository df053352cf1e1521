-- uses: daily_stock_snapshots
SELECT store_id, sku_id, date AS as_of_date, on_hand_close AS on_hand_units, (on_hand_close = 0)::INTEGER AS stockout_flag
FROM daily_stock_snapshots
WHERE on_hand_close IS NOT NULL
QUALIFY date = max(date) OVER (PARTITION BY store_id, sku_id)
