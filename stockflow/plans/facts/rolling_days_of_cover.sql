-- uses: fact_inventory, clean_sales_rows
SELECT
    stock.date, stock.store_id, stock.sku_id, on_hand_units,
    sum(coalesce(units_sold, 0)) / nullif(count(sale.date), 0) AS avg_daily_demand_4w,
    if(avg_daily_demand_4w > 0, round_even((on_hand_units / avg_daily_demand_4w) * 1000, 0) / 1000, 0) AS days_of_cover
FROM fact_inventory AS stock
LEFT JOIN clean_sales_rows AS sale
    ON sale.store_id = stock.store_id AND sale.sku_id = stock.sku_id AND stock.date - sale.date BETWEEN 0 AND 27
GROUP BY stock.date, stock.store_id, stock.sku_id, on_hand_units
