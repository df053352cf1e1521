-- uses: replenishment_inputs, clean_planning_settings
-- z is found by Newton's method on the power series of the normal distribution function.
WITH RECURSIVE chosen AS (
    SELECT
        *,
        planner_service_level IS NOT NULL AS overridden,
        least(greatest(coalesce(planner_service_level, service_level_target), 0.5), 0.999) AS service_level
    FROM replenishment_inputs LEFT JOIN clean_planning_settings USING (store_id, sku_id)
), newton (service_level, z, step) AS (
    SELECT DISTINCT service_level, 0::DOUBLE, 0 FROM chosen
    UNION ALL
    SELECT
        service_level,
        z + (service_level - 0.5) * sqrt(2 * pi()) * exp(z * z / 2)
            - list_sum([pow(z, 2 * k + 1) * pow(2, k) * gamma(k + 1) / gamma(2 * k + 2) FOR k IN range(60)]),
        step + 1
    FROM newton WHERE step < 20
)
SELECT
    store_id, sku_id, overridden, service_level, z,
    z * demand_std_dev * sqrt(lead_time_days) AS safety_stock,
    avg_daily_demand * lead_time_days + z * demand_std_dev * sqrt(lead_time_days) AS rop
FROM chosen JOIN newton USING (service_level)
WHERE step = 20
