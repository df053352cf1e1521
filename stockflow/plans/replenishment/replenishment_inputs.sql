-- uses: fact_sales, series_lead_times, product_catalog, normal_quantiles
WITH demand AS (
    SELECT
        store_id, sku_id,
        sum(coalesce(units_sold, 0)) / count(*) AS mean,
        coalesce(stddev_samp(coalesce(units_sold, 0)), 0) AS deviation
    FROM fact_sales WHERE date > (SELECT max(date) - 56 FROM fact_sales) GROUP BY ALL
), targeted AS (
    SELECT demand.*, lead_time_days, CASE
        WHEN category = 'grocery' THEN 0.97
        WHEN category IN ('snacks', 'beverages') THEN 0.96
        WHEN category IN ('home_care', 'personal_care') THEN 0.94
        ELSE 0.95
    END::DOUBLE AS service_level
    FROM demand JOIN series_lead_times USING (store_id, sku_id) LEFT JOIN product_catalog USING (sku_id)
)
SELECT
    store_id, sku_id,
    round_even(mean * 1000, 0) / 1000 AS avg_daily_demand,
    round_even(deviation * 1000, 0) / 1000 AS demand_std_dev,
    lead_time_days,
    service_level AS service_level_target,
    round_even((mean * lead_time_days + z * deviation * sqrt(lead_time_days)) * 100, 0) / 100 AS reorder_point,
    round_even((z * deviation * sqrt(lead_time_days)) * 100, 0) / 100 AS safety_stock,
    greatest(ceil(mean * 28), 0) AS recommended_order_qty
FROM targeted JOIN normal_quantiles USING (service_level)
