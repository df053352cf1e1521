-- uses: replenishment_inputs, series_lead_times, normal_quantiles
WITH buffers AS (
    SELECT
        store_id, sku_id, lead_time_std_dev,
        z * demand_std_dev * sqrt(lead_time_days) AS demand_only_safety_stock,
        z * sqrt(lead_time_days * demand_std_dev ^ 2 + avg_daily_demand ^ 2 * lead_time_std_dev ^ 2) AS safety_stock,
        avg_daily_demand * lead_time_days AS lead_time_demand
    FROM replenishment_inputs
    JOIN series_lead_times USING (store_id, sku_id, lead_time_days)
    JOIN normal_quantiles ON service_level = service_level_target
)
SELECT * EXCLUDE lead_time_demand, lead_time_demand + safety_stock AS rop FROM buffers
