-- uses: fact_sales, fact_inventory, replenishment_inputs
SELECT
    date, store_id, sku_id, left(sku_id, 3) AS category, units_sold, revenue, on_hand_units, stockout_flag,
    days_of_cover, avg_daily_demand, if(stockout_flag = 1, avg_daily_demand, 0) AS lost_sales_units
FROM fact_sales
FULL JOIN fact_inventory USING (date, store_id, sku_id)
LEFT JOIN replenishment_inputs USING (store_id, sku_id)
