-- uses: fact_inventory, clean_purchase_orders
SELECT
    stock.store_id, stock.sku_id,
    count(DISTINCT date) AS stockout_days,
    count(DISTINCT date) FILTER (po_id IS NOT NULL) AS awaiting_days,
    count(*) FILTER (po_id IS NULL) AS unordered_days,
    count(DISTINCT po_id) AS orders_involved
FROM fact_inventory AS stock
LEFT JOIN (SELECT * FROM clean_purchase_orders WHERE order_qty > 0) AS placed
    ON placed.store_id = stock.store_id AND placed.sku_id = stock.sku_id
    AND order_date <= date AND date < expected_receipt_date
WHERE stockout_flag = 1
GROUP BY ALL
