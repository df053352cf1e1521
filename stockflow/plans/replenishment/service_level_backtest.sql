-- uses: fact_sales, series_lead_times, normal_quantiles
WITH days AS (
    SELECT store_id, sku_id, coalesce(units_sold, 0) AS units, max(date) OVER () - date AS age FROM fact_sales
), series AS (
    SELECT
        store_id, sku_id, ceil(lead_time_days) AS lead_days,
        coalesce(avg(units) FILTER (age BETWEEN 28 AND 83), 0) AS mean,
        coalesce(stddev_samp(units) FILTER (age BETWEEN 28 AND 83), 0) AS deviation
    FROM days JOIN series_lead_times USING (store_id, sku_id)
    WHERE ceil(lead_time_days) BETWEEN 1 AND 28
    GROUP BY ALL
), runs AS (
    SELECT series.*, sum(units) OVER run AS demand
    FROM days JOIN series USING (store_id, sku_id)
    WHERE age < 28
    WINDOW run AS (PARTITION BY store_id, sku_id ORDER BY age ROWS lead_days::INTEGER - 1 PRECEDING)
    QUALIFY count(*) OVER run = lead_days
), counts AS (
    SELECT
        service_level,
        (SELECT count(*) FROM runs) AS window_count,
        (SELECT count(*) FROM runs WHERE demand <= mean * lead_days + z * deviation * sqrt(lead_days)) AS covered_count,
        z * (SELECT coalesce(sum(deviation * sqrt(lead_days)), 0) FROM series) AS total_safety_stock
    FROM normal_quantiles
)
SELECT * EXCLUDE total_safety_stock, covered_count / nullif(window_count, 0) AS achieved_level, total_safety_stock
FROM counts
