-- uses: daily_stock_snapshots, clean_sales_rows, clean_purchase_orders
WITH previous AS (
    SELECT date + 1 AS date, store_id, sku_id, on_hand_close AS opening FROM daily_stock_snapshots
), sold AS (
    SELECT date, store_id, sku_id, sum(units_sold) AS units_sold FROM clean_sales_rows GROUP BY ALL
), due AS (
    SELECT expected_receipt_date AS date, store_id, sku_id, sum(order_qty) AS units_due
    FROM clean_purchase_orders GROUP BY ALL
), checked AS (
    SELECT store_id, sku_id, on_hand_close - opening + coalesce(units_sold, 0) - coalesce(units_due, 0) AS difference
    FROM daily_stock_snapshots
    JOIN previous USING (date, store_id, sku_id)
    LEFT JOIN sold USING (date, store_id, sku_id)
    LEFT JOIN due USING (date, store_id, sku_id)
    WHERE on_hand_close IS NOT NULL AND opening IS NOT NULL
)
SELECT
    store_id, sku_id, count(*) AS checked_days, count(*) FILTER (abs(difference) > 1e-6) AS mismatch_days,
    sum(difference) AS net_difference, sum(abs(difference)) AS absolute_difference
FROM checked GROUP BY ALL
