-- uses: typed_orders
SELECT * EXCLUDE po_id REPLACE (coalesce(lead_time_days, expected_receipt_date - order_date) AS lead_time_days)
FROM typed_orders
QUALIFY row_number() OVER (
    PARTITION BY store_id, sku_id, order_date, expected_receipt_date, order_qty ORDER BY row_no
) = 1
