-- uses: typed_sales, product_catalog
SELECT
    date, store_id,
    coalesce(sum(units_sold), 0) AS units_sold,
    coalesce(sum(units_sold * price), 0) AS revenue,
    count(*) AS row_count,
    count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE > date + 1) AS late_rows
FROM typed_sales LEFT JOIN product_catalog USING (sku_id)
WHERE date IS NOT NULL
GROUP BY date, store_id
