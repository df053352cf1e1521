-- uses: fact_sales, clean_purchase_orders
WITH described AS (
    SELECT
        store_id, sku_id, count(lead_time_days) AS order_count, median(lead_time_days) AS own,
        (SELECT median(lead_time_days) FROM clean_purchase_orders) AS overall,
        coalesce(stddev_samp(lead_time_days), 0) AS lead_time_std_dev
    FROM (SELECT DISTINCT store_id, sku_id FROM fact_sales)
    LEFT JOIN clean_purchase_orders USING (store_id, sku_id)
    GROUP BY store_id, sku_id
)
SELECT
    store_id, sku_id, order_count, greatest(coalesce(own, overall, 3), 0) AS lead_time_days, lead_time_std_dev,
    CASE WHEN own IS NOT NULL THEN 'series' WHEN overall IS NOT NULL THEN 'overall' ELSE 'default' END AS source
FROM described
