-- uses: replenishment_policy, sku_unit_economics
SELECT
    store_id, sku_id,
    if(on_hand_units < rop, 1, 0) AS baseline_stockout_flag,
    30 * baseline_stockout_flag AS stockout_days_avoided,
    baseline_stockout_flag * avg_daily_demand * lead_time_days AS lost_units_avoided_base,
    1.2 * lost_units_avoided_base AS lost_units_avoided_best,
    0.8 * lost_units_avoided_base AS lost_units_avoided_worst,
    lost_units_avoided_base * unit_price AS lost_sales_value_base,
    lost_units_avoided_best * unit_price AS lost_sales_value_best,
    lost_units_avoided_worst * unit_price AS lost_sales_value_worst,
    on_hand_units * unit_cost AS inventory_value_before,
    (on_hand_units + recommended_order_qty) * unit_cost AS inventory_value_after,
    inventory_value_after - inventory_value_before AS inventory_value_change,
    recommended_order_qty * unit_cost_by_rate AS inventory_value_change_by_rate
FROM replenishment_policy JOIN (SELECT sku_id, unit_cost_by_rate FROM sku_unit_economics) USING (sku_id)
