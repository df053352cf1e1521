-- uses: store_stockout_contribution
SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY stockout_days DESC, store_id))::INTEGER AS rank,
    store_id,
    stockout_days
FROM store_stockout_contribution
QUALIFY rank <= 3
