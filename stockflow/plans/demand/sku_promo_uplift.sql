-- uses: fact_sales, fact_inventory, clean_calendar
WITH sales AS (
    SELECT
        sku_id,
        avg(units_sold) FILTER (promo_flag <> 0) AS promo_avg_units,
        avg(units_sold) FILTER (promo_flag = 0) AS regular_avg_units,
        promo_avg_units / nullif(regular_avg_units, 0) AS uplift_ratio
    FROM fact_sales GROUP BY sku_id
), stockouts AS (
    SELECT
        sku_id,
        avg(stockout_flag) FILTER (promo_flag <> 0) AS promo_stockout_rate,
        avg(stockout_flag) FILTER (coalesce(promo_flag, 0) = 0) AS regular_stockout_rate
    FROM fact_inventory LEFT JOIN clean_calendar USING (date) GROUP BY sku_id
)
SELECT * FROM sales LEFT JOIN stockouts USING (sku_id)
