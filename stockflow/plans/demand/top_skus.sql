-- uses: fact_sales
WITH skus AS (
    SELECT
        sku_id,
        round_even(sum(units_sold) * 1000, 0) / 1000 AS units,
        round_even(sum(revenue) * 1000, 0) / 1000 AS revenue
    FROM fact_sales GROUP BY sku_id
), lists AS (
    SELECT 'revenue' AS ranked_by, (row_number() OVER (ORDER BY revenue DESC, sku_id))::INTEGER AS rank, * FROM skus
    UNION ALL
    SELECT 'units', (row_number() OVER (ORDER BY units DESC, sku_id))::INTEGER, * FROM skus
)
SELECT * FROM lists WHERE rank <= 10
