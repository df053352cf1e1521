-- Every stock snapshot, typed.
SELECT
    row_no,
    if(date SIMILAR TO '\d{4}-\d\d-\d\d' AND date >= '0001', try_cast(date AS DATE), NULL) AS date,
    coalesce(nullif(upper(store_id), ''), 'NAN') AS store_id,
    coalesce(nullif(upper(sku_id), ''), 'NAN') AS sku_id,
    if(on_hand_close SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        AND isfinite(try_cast(on_hand_close AS DOUBLE)), try_cast(on_hand_close AS DOUBLE), NULL) AS on_hand_close
FROM (
    SELECT row_no, regexp_replace(COLUMNS(* EXCLUDE (row_no, received_at)), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
    FROM inventory_daily
)
