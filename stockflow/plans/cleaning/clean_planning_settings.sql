WITH stripped AS (
    SELECT row_no, regexp_replace(COLUMNS(* EXCLUDE row_no), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
    FROM planning_settings
), typed AS (
    SELECT
        row_no,
        coalesce(nullif(upper(store_id), ''), 'NAN') AS store_id,
        coalesce(nullif(upper(sku_id), ''), 'NAN') AS sku_id,
        if(max_store_capacity SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        AND isfinite(try_cast(max_store_capacity AS DOUBLE)), try_cast(max_store_capacity AS DOUBLE), NULL) AS max_store_capacity,
        if(planner_service_level SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        AND isfinite(try_cast(planner_service_level AS DOUBLE)), try_cast(planner_service_level AS DOUBLE), NULL) AS planner_service_level
    FROM stripped
)
SELECT * EXCLUDE row_no FROM typed QUALIFY row_number() OVER (PARTITION BY store_id, sku_id ORDER BY row_no) = 1
