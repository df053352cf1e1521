-- uses: fact_inventory, worst_stockout_categories
SELECT left(sku_id, 3) AS category, store_id, sum(stockout_flag)::BIGINT AS stockout_days
FROM fact_inventory WHERE category IN (FROM worst_stockout_categories) GROUP BY ALL
