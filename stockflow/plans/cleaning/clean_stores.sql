WITH stripped AS (
    SELECT row_no, regexp_replace(COLUMNS(* EXCLUDE row_no), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') FROM stores
), typed AS (
    SELECT
        row_no,
        coalesce(nullif(upper(store_id), ''), 'NAN') AS store_id,
        coalesce(nullif(upper(region), ''), 'NAN') AS region,
        if(city_tier SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        AND isfinite(try_cast(city_tier AS DOUBLE)), try_cast(city_tier AS DOUBLE), NULL) AS city_tier,
        coalesce(nullif(upper(store_size), ''), 'NAN') AS store_size
    FROM stripped
)
SELECT * EXCLUDE row_no FROM typed QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY row_no) = 1
