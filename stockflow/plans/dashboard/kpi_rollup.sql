-- uses: dashboard_extract, replenishment_inputs
WITH days AS (
    SELECT
        store_id AS store, sku_id AS sku, category, 'ALL' AS total,
        units_sold, revenue, stockout_flag, lost_sales_units, recommended_order_qty,
        row_number() OVER (PARTITION BY store_id, sku_id) = 1 AS once
    FROM dashboard_extract LEFT JOIN replenishment_inputs USING (store_id, sku_id)
), members AS (
    SELECT
        level, member,
        count(*) FILTER (once) AS series_count,
        coalesce(sum(units_sold), 0) AS units_sold,
        coalesce(sum(revenue), 0) AS revenue,
        coalesce(sum(stockout_flag), 0)::BIGINT AS stockout_days,
        coalesce(sum(lost_sales_units), 0) AS lost_sales_units,
        coalesce(sum(recommended_order_qty) FILTER (once), 0) AS recommended_order_qty
    FROM days UNPIVOT (member FOR level IN (store, sku, category, total))
    GROUP BY ALL
)
SELECT *, units_sold / nullif(units_sold + lost_sales_units, 0) AS fill_rate FROM members
