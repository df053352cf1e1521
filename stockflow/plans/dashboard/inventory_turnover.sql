-- uses: fact_sales, fact_inventory, product_catalog
WITH sold AS (
    SELECT sku_id, sum(units_sold) AS units_sold FROM fact_sales GROUP BY sku_id
), held AS (
    SELECT sku_id, sum(greatest(on_hand_units, 0)) / (SELECT count(DISTINCT date) FROM fact_inventory) AS units_held
    FROM fact_inventory GROUP BY sku_id
), skus AS (
    SELECT
        coalesce(category, 'unknown') AS category, price, cost,
        coalesce(units_sold, 0) AS units_sold, coalesce(units_held, 0) * cost AS stock_value,
        (SELECT count(DISTINCT date) / 365 FROM fact_sales) AS years
    FROM sold FULL JOIN held USING (sku_id) LEFT JOIN product_catalog USING (sku_id)
)
SELECT
    category,
    count(*) AS sku_count,
    sum(units_sold * cost) AS cost_of_sales,
    sum(units_sold * (price - cost)) AS gross_margin,
    sum(stock_value) AS avg_stock_value,
    cost_of_sales / nullif(sum(stock_value * years), 0) AS annual_turns,
    gross_margin / nullif(sum(stock_value * years) FILTER (price IS NOT NULL), 0) AS margin_return,
    count(*) - count(cost) AS skus_without_cost,
    count(*) - count(price - cost) AS skus_without_margin
FROM skus
GROUP BY category
