-- Every goods receipt row, typed. Its date may carry a time or be written day first.
SELECT
    row_no,
    coalesce(nullif(upper(receipt_id), ''), 'NAN') AS receipt_id,
    coalesce(nullif(upper(po_id), ''), 'NAN') AS po_id,
    if(iso SIMILAR TO '\d{4}-\d\d-\d\d' AND iso >= '0001', try_cast(iso AS DATE), NULL) AS received_date,
    if(received_qty SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        AND isfinite(try_cast(received_qty AS DOUBLE)), try_cast(received_qty AS DOUBLE), NULL) AS received_qty
FROM (
    SELECT *, CASE
        WHEN received_date SIMILAR TO '\d\d/\d\d/\d{4}'
            THEN received_date[7:] || '-' || received_date[4:5] || '-' || received_date[:2]
        WHEN received_date SIMILAR TO '.{10} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' THEN received_date[:10]
        ELSE received_date
    END AS iso
    FROM (
        SELECT row_no, regexp_replace(COLUMNS('_(id|date|qty)$'), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
        FROM goods_receipts
    )
)
