-- uses: inventory_risk
SELECT
    (row_number() OVER (ORDER BY doh DESC, store_id, sku_id, date))::INTEGER AS rank,
    * EXCLUDE (lead_time_days, lt_demand)
FROM inventory_risk WHERE risk_segment = 'Overstock Risk'
QUALIFY rank <= 10
