-- uses: fact_sales, clean_sales_rows, product_catalog
WITH reported AS (
    SELECT date, store_id, sku_id, sum(units_sold) AS units FROM (SELECT DISTINCT * FROM clean_sales_rows) GROUP BY ALL
), filled AS (
    SELECT fact_sales.* REPLACE (coalesce(units, 0) AS units_sold)
    FROM fact_sales LEFT JOIN reported USING (date, store_id, sku_id)
), quartiles AS (
    SELECT store_id, sku_id, quantile_cont(units_sold, 0.25) AS q1, quantile_cont(units_sold, 0.75) AS q3
    FROM filled GROUP BY ALL
)
SELECT filled.* REPLACE (
    round_even((units_sold * coalesce(price, 0)) * 1000, 0) / 1000 AS revenue,
    round_even((units_sold * (coalesce(price, 0) - coalesce(cost, 0))) * 1000, 0) / 1000 AS margin_proxy,
    units_sold NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS outlier_flag
)
FROM filled JOIN quartiles USING (store_id, sku_id) LEFT JOIN product_catalog USING (sku_id)
