-- uses: fact_inventory
SELECT left(sku_id, 3) AS category FROM fact_inventory GROUP BY category ORDER BY avg(stockout_flag) DESC, category LIMIT 2
