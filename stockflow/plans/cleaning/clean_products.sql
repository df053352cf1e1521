SELECT
    row_no,
    coalesce(nullif(upper(sku_id), ''), 'NAN') AS sku_id,
    coalesce(regexp_replace(lower(category), '[\s\v\x{85}\pZ]+', '_', 'g'), 'unknown') AS category,
    if(price SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        AND isfinite(try_cast(price AS DOUBLE)), try_cast(price AS DOUBLE), NULL) AS price,
    if(cost SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        AND isfinite(try_cast(cost AS DOUBLE)), try_cast(cost AS DOUBLE), NULL) AS cost,
    if(shelf_life_days SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        AND isfinite(try_cast(shelf_life_days AS DOUBLE)), try_cast(shelf_life_days AS DOUBLE), NULL) AS shelf_life_days,
    if(moq_units SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        AND isfinite(try_cast(moq_units AS DOUBLE)), try_cast(moq_units AS DOUBLE), NULL) AS moq_units
FROM (
    SELECT row_no, regexp_replace(COLUMNS(* EXCLUDE row_no), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
    FROM products
)
