WITH stripped AS (
    SELECT row_no, regexp_replace(COLUMNS(* EXCLUDE row_no), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') FROM calendar
), typed AS (
    SELECT
        row_no,
        if(date SIMILAR TO '\d{4}-\d\d-\d\d' AND date >= '0001', try_cast(date AS DATE), NULL) AS date,
        coalesce(try_cast(trunc(try_cast(
            regexp_extract(COLUMNS(* EXCLUDE (row_no, date)), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
        AS DOUBLE)) AS INTEGER), 0)
    FROM stripped
)
SELECT * EXCLUDE row_no FROM typed QUALIFY row_number() OVER (PARTITION BY date ORDER BY row_no) = 1
