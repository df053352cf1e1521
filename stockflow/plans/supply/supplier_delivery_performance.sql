-- uses: order_fulfilment, replenishment_inputs, normal_quantiles, typed_snapshots
WITH orders AS (
    SELECT
        *,
        order_qty > 0 AND expected_receipt_date BETWEEN order_date AND (SELECT max(date) FROM typed_snapshots) AS due,
        if(first_receipt_date >= order_date, first_receipt_date - order_date, NULL) AS days_taken
    FROM order_fulfilment
), record AS (
    SELECT
        store_id, sku_id,
        count(*) FILTER (due) AS due_orders,
        avg(if(completed_date <= expected_receipt_date, 1, 0)) FILTER (due) AS on_time_in_full_rate,
        1 - sum(outstanding_qty) FILTER (due) / sum(order_qty) FILTER (due) AS quantity_fill_rate,
        avg(first_receipt_date - expected_receipt_date) FILTER (due) AS mean_delay_days,
        count(days_taken) AS measured_orders,
        median(days_taken) AS actual_lead_time_days,
        coalesce(stddev_samp(days_taken), 0) AS actual_lead_time_std_dev
    FROM orders FULL JOIN (SELECT store_id, sku_id FROM replenishment_inputs) USING (store_id, sku_id)
    GROUP BY ALL
)
SELECT
    record.*,
    lead_time_days AS planned_lead_time_days,
    coalesce(actual_lead_time_days, lead_time_days) AS corrected_lead_time_days,
    avg_daily_demand * corrected_lead_time_days + z * demand_std_dev * sqrt(corrected_lead_time_days) AS corrected_rop
FROM record
LEFT JOIN replenishment_inputs USING (store_id, sku_id)
LEFT JOIN normal_quantiles ON service_level = service_level_target
