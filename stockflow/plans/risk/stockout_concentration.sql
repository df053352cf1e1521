-- uses: fact_inventory
SELECT
    *,
    row_number() OVER worst_first AS rank,
    stockout_days / nullif(sum(stockout_days) OVER (), 0) AS share,
    sum(stockout_days) OVER worst_first / nullif(sum(stockout_days) OVER (), 0) AS cumulative_share
FROM (
    SELECT store_id, sum(stockout_flag)::BIGINT AS stockout_days, avg(stockout_flag) AS stockout_rate
    FROM fact_inventory GROUP BY ALL
)
WINDOW worst_first AS (ORDER BY stockout_days DESC, store_id)
