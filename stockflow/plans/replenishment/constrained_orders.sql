-- uses: replenishment_policy, product_catalog, clean_planning_settings
WITH steps AS (
    SELECT
        store_id, sku_id, raw_order_qty, moq_units, shelf_life_days, max_store_capacity,
        if(raw_order_qty > 0 AND raw_order_qty < moq_units, moq_units, raw_order_qty) AS raised,
        if(raised > avg_daily_demand * shelf_life_days, avg_daily_demand * shelf_life_days, raised) AS sellable,
        if(sellable > max_store_capacity, max_store_capacity, sellable) AS storable
    FROM replenishment_policy
    LEFT JOIN product_catalog USING (sku_id)
    LEFT JOIN clean_planning_settings USING (store_id, sku_id)
)
SELECT * EXCLUDE (raised, sellable, storable), round_even(storable, 0)::BIGINT AS order_qty FROM steps
