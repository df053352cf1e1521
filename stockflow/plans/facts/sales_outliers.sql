-- uses: fact_sales
SELECT date, store_id, sku_id, units_sold, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM fact_sales
JOIN (
    SELECT store_id, sku_id, quantile_cont(units_sold, 0.25) AS q1, quantile_cont(units_sold, 0.75) AS q3
    FROM fact_sales GROUP BY ALL
) USING (store_id, sku_id)
WHERE outlier_flag
