-- uses: clean_purchase_orders, typed_orders
SELECT *
FROM clean_purchase_orders JOIN (SELECT po_id, count(*) AS times_received FROM typed_orders GROUP BY ALL) USING (po_id)
