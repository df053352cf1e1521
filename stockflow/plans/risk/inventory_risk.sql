-- uses: fact_inventory, replenishment_inputs
SELECT
    date, store_id, sku_id, on_hand_units, avg_daily_demand, lead_time_days,
    round_even((on_hand_units / nullif(avg_daily_demand, 0)) * 1000, 0) / 1000 AS doh,
    avg_daily_demand * lead_time_days AS lt_demand,
    CASE
        WHEN on_hand_units < lt_demand THEN 'Stockout Risk'
        WHEN doh > 45 THEN 'Overstock Risk'
        ELSE 'Healthy'
    END AS risk_segment,
    CASE risk_segment
        WHEN 'Stockout Risk' THEN 'Replenish / Expedite'
        WHEN 'Overstock Risk' THEN 'Transfer / Discount / Reduce Reorder'
        ELSE 'Maintain'
    END AS recommended_action
FROM fact_inventory LEFT JOIN replenishment_inputs USING (store_id, sku_id)
