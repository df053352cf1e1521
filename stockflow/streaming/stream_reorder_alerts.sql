-- uses: daily_stock_snapshots, replenishment_inputs
WITH below_ever_since AS (
    SELECT *
    FROM daily_stock_snapshots JOIN replenishment_inputs USING (store_id, sku_id)
    WHERE on_hand_close IS NOT NULL
    QUALIFY bool_and(on_hand_close < reorder_point) OVER (PARTITION BY store_id, sku_id ORDER BY date DESC)
)
SELECT
    store_id, sku_id, max(date) AS as_of_date, arg_max(on_hand_close, date) AS on_hand_units, reorder_point,
    min(date) AS below_since
FROM below_ever_since GROUP BY ALL
