-- uses: fact_inventory, replenishment_inputs, product_catalog
WITH today AS (
    SELECT * FROM fact_inventory QUALIFY date = max(date) OVER ()
)
SELECT
    store_id, sku_id, on_hand_units, avg_daily_demand, shelf_life_days,
    on_hand_units - if(avg_daily_demand > 0, avg_daily_demand * shelf_life_days, 0) AS expiring_units,
    expiring_units * cost AS expiring_value
FROM today LEFT JOIN replenishment_inputs USING (store_id, sku_id) JOIN product_catalog USING (sku_id)
WHERE shelf_life_days > 0 AND expiring_units > 0
