-- uses: clean_purchase_orders, typed_receipts, typed_snapshots
WITH clock AS (
    SELECT max(date) AS today FROM typed_snapshots
), firsts AS (
    SELECT * FROM typed_receipts QUALIFY receipt_id = 'NAN' OR row_no = min(row_no) OVER (PARTITION BY receipt_id)
), counted AS (
    SELECT po_id, received_date, received_qty AS units,
        sum(received_qty) OVER (PARTITION BY po_id ORDER BY received_date) AS so_far
    FROM firsts
    WHERE po_id <> 'NAN' AND received_qty > 0 AND received_date <= (FROM clock)
), matched AS (
    SELECT
        po_id, store_id, sku_id, order_date, expected_receipt_date, order_qty,
        count(units) AS receipt_count, coalesce(sum(units), 0) AS received_qty,
        min(received_date) AS first_receipt_date,
        min(received_date) FILTER (order_qty > 0 AND so_far >= order_qty) AS completed_date
    FROM clean_purchase_orders LEFT JOIN counted USING (po_id)
    GROUP BY ALL
)
SELECT
    *,
    if(order_qty > 0, greatest(order_qty - received_qty, 0), NULL) AS outstanding_qty,
    CASE
        WHEN outstanding_qty IS NULL THEN 'unknown'
        WHEN completed_date IS NOT NULL THEN 'complete'
        WHEN expected_receipt_date < (FROM clock) THEN 'overdue'
        ELSE 'open'
    END AS status
FROM matched
