-- uses: current_risk_monitor
WITH limits AS (
    SELECT
        store_id, sku_id,
        if(risk_segment = 'Overstock Risk', 'give', 'receive') AS role,
        if(role = 'give', floor(on_hand_units - 45 * avg_daily_demand), ceil(lt_demand - on_hand_units))::BIGINT
            AS limit_units
    FROM current_risk_monitor
    WHERE risk_segment <> 'Healthy' AND 'NAN' NOT IN (store_id, sku_id) AND limit_units > 0
), skus AS (
    SELECT sku_id, min(units)::BIGINT AS sku_moved_units
    FROM (SELECT sku_id, role, sum(limit_units) AS units FROM limits GROUP BY ALL)
    GROUP BY sku_id HAVING count(*) = 2
)
SELECT
    limits.*,
    least(limit_units, greatest(sku_moved_units + limit_units - sum(limit_units) OVER queue, 0))::BIGINT AS moved_units,
    sku_moved_units
FROM limits JOIN skus USING (sku_id)
WINDOW queue AS (PARTITION BY sku_id, role ORDER BY limit_units DESC, store_id)
