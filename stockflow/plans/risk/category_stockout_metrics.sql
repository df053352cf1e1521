-- uses: fact_inventory, replenishment_inputs, worst_stockout_categories
SELECT
    left(sku_id, 3) AS category,
    round_even(avg(stockout_flag) * 1000, 0) / 1000 AS stockout_rate,
    round_even(coalesce(sum(stockout_flag * avg_daily_demand), 0) * 1000, 0) / 1000 AS lost_sales_proxy_units,
    round_even(stddev_samp(avg_daily_demand) * 1000, 0) / 1000 AS demand_volatility
FROM fact_inventory LEFT JOIN replenishment_inputs USING (store_id, sku_id)
WHERE category IN (FROM worst_stockout_categories)
GROUP BY category
