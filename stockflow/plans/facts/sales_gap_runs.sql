-- uses: fact_sales
WITH gaps AS (
    SELECT *, date - (row_number() OVER (PARTITION BY store_id, sku_id ORDER BY date))::INTEGER AS run
    FROM fact_sales WHERE units_sold IS NULL
)
SELECT
    store_id, sku_id, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS gap_days,
    CASE
        WHEN start_date = (SELECT min(date) FROM fact_sales) THEN 'leading'
        WHEN end_date = (SELECT max(date) FROM fact_sales) THEN 'trailing'
        ELSE 'inner'
    END AS gap_kind
FROM gaps GROUP BY store_id, sku_id, run
