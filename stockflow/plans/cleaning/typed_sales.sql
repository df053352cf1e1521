-- Every sales row, typed, with its arrival time.
SELECT
    if(date SIMILAR TO '\d{4}-\d\d-\d\d' AND date >= '0001', try_cast(date AS DATE), NULL) AS date,
    coalesce(nullif(upper(store_id), ''), 'NAN') AS store_id,
    coalesce(nullif(upper(sku_id), ''), 'NAN') AS sku_id,
    if(units_sold SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        AND isfinite(try_cast(units_sold AS DOUBLE)), try_cast(units_sold AS DOUBLE), NULL) AS units_sold,
    if(true_demand_units SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        AND isfinite(try_cast(true_demand_units AS DOUBLE)), try_cast(true_demand_units AS DOUBLE), NULL) AS true_demand_units,
    received_at
FROM (
    SELECT received_at, regexp_replace(COLUMNS(* EXCLUDE received_at), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
    FROM sales_daily
)
