-- uses: inventory_risk
WITH changes AS (
    SELECT store_id, sku_id, date AS segment_since,
        lag(risk_segment) OVER (PARTITION BY store_id, sku_id ORDER BY date) AS previous_segment
    FROM inventory_risk
    QUALIFY previous_segment IS DISTINCT FROM risk_segment
), last_change AS (
    SELECT * FROM changes QUALIFY segment_since = max(segment_since) OVER (PARTITION BY store_id, sku_id)
)
SELECT
    store_id, sku_id, on_hand_units, avg_daily_demand, doh, lt_demand, risk_segment, recommended_action,
    segment_since, (date - segment_since + 1)::INTEGER AS days_in_segment, previous_segment
FROM inventory_risk JOIN last_change USING (store_id, sku_id)
WHERE date = (SELECT max(date) FROM inventory_risk)
