-- uses: store_stockout_contribution
SELECT (row_number() OVER (ORDER BY stockout_days DESC, store_id))::INTEGER AS rank, *
FROM (SELECT store_id, sum(stockout_days)::BIGINT AS stockout_days FROM store_stockout_contribution GROUP BY ALL)
QUALIFY rank <= 10
