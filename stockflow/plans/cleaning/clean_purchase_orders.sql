-- uses: typed_orders
SELECT * EXCLUDE row_no REPLACE (coalesce(lead_time_days, expected_receipt_date - order_date) AS lead_time_days)
FROM typed_orders
QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY row_no) = 1
