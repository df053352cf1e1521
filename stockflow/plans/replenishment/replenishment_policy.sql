-- uses: replenishment_inputs, fact_inventory, sku_unit_economics, normal_quantiles
WITH levels AS (
    SELECT store_id, sku_id, avg_daily_demand, lead_time_days, service_level_target, z,
        z * demand_std_dev * sqrt(lead_time_days) AS safety_stock
    FROM replenishment_inputs JOIN normal_quantiles ON service_level = service_level_target
), today AS (
    SELECT store_id, sku_id, on_hand_units FROM fact_inventory QUALIFY date = max(date) OVER ()
)
SELECT
    levels.*,
    avg_daily_demand * lead_time_days + safety_stock AS rop,
    on_hand_units,
    30 * avg_daily_demand AS order_up_to_level,
    if(on_hand_units IS NULL, NULL, greatest(order_up_to_level - on_hand_units, 0)) AS raw_order_qty,
    round_even(raw_order_qty, 0)::BIGINT AS recommended_order_qty,
    unit_price,
    unit_cost
FROM levels LEFT JOIN today USING (store_id, sku_id) LEFT JOIN sku_unit_economics USING (sku_id)
