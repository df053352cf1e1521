-- uses: fact_inventory, replenishment_inputs, daily_stock_snapshots
WITH stockouts AS (
    SELECT *, date - (row_number() OVER (PARTITION BY store_id, sku_id ORDER BY date))::INTEGER AS run
    FROM fact_inventory WHERE stockout_flag = 1
), episodes AS (
    SELECT store_id, sku_id, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS stockout_days
    FROM stockouts GROUP BY store_id, sku_id, run
)
SELECT
    episodes.*,
    stockout_days * avg_daily_demand AS lost_sales_units,
    end_date = (SELECT max(date) FROM fact_inventory) AS still_open,
    NOT EXISTS (
        FROM daily_stock_snapshots AS reading
        WHERE reading.store_id = episodes.store_id AND reading.sku_id = episodes.sku_id
            AND reading.date <= start_date AND on_hand_close IS NOT NULL
    ) AS before_first_reading
FROM episodes LEFT JOIN replenishment_inputs USING (store_id, sku_id)
