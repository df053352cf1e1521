-- Every purchase order row, typed.
SELECT
    row_no,
    coalesce(nullif(upper(po_id), ''), 'NAN') AS po_id,
    if(order_date SIMILAR TO '\d{4}-\d\d-\d\d' AND order_date >= '0001', try_cast(order_date AS DATE), NULL) AS order_date,
    coalesce(nullif(upper(store_id), ''), 'NAN') AS store_id,
    coalesce(nullif(upper(sku_id), ''), 'NAN') AS sku_id,
    if(order_qty SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        AND isfinite(try_cast(order_qty AS DOUBLE)), try_cast(order_qty AS DOUBLE), NULL) AS order_qty,
    if(lead_time_days SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        AND isfinite(try_cast(lead_time_days AS DOUBLE)), try_cast(lead_time_days AS DOUBLE), NULL) AS lead_time_days,
    if(expected_receipt_date SIMILAR TO '\d{4}-\d\d-\d\d' AND expected_receipt_date >= '0001', try_cast(expected_receipt_date AS DATE), NULL) AS expected_receipt_date
FROM (
    SELECT row_no, regexp_replace(COLUMNS(* EXCLUDE (row_no, received_at)), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
    FROM purchase_orders
)
