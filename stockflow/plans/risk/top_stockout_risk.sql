-- uses: inventory_risk
SELECT (row_number() OVER (ORDER BY on_hand_units, store_id, sku_id, date))::INTEGER AS rank, * EXCLUDE doh
FROM inventory_risk WHERE risk_segment = 'Stockout Risk'
QUALIFY rank <= 10
