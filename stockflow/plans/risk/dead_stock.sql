-- uses: fact_inventory, clean_sales_rows, product_catalog
WITH today AS (
    SELECT *, min(date) FILTER (on_hand_units > 0) OVER (PARTITION BY store_id, sku_id) AS first_stocked
    FROM fact_inventory QUALIFY date = max(date) OVER ()
), last_sales AS (
    SELECT store_id, sku_id, max(date) AS last_sale_date FROM clean_sales_rows WHERE units_sold > 0 GROUP BY ALL
)
SELECT
    store_id, sku_id, on_hand_units, last_sale_date,
    (date - coalesce(last_sale_date, first_stocked))::INTEGER AS idle_days,
    on_hand_units * cost AS stock_value
FROM today LEFT JOIN last_sales USING (store_id, sku_id) LEFT JOIN product_catalog USING (sku_id)
WHERE on_hand_units > 0 AND idle_days >= 56
