-- uses: series_impact
SELECT metric, round_even(coalesce(amount, 0) * 1000, 0) / 1000 AS value
FROM (
    SELECT
        sum(stockout_days_avoided)::DOUBLE AS "Stockout Days Avoided",
        sum(lost_units_avoided_base) AS "Lost Units Avoided (Base)",
        sum(lost_units_avoided_best) AS "Lost Units Avoided (Best)",
        sum(lost_units_avoided_worst) AS "Lost Units Avoided (Worst)",
        sum(lost_sales_value_base) AS "Lost Sales Value ₹ (Base)",
        sum(lost_sales_value_best) AS "Lost Sales Value ₹ (Best)",
        sum(lost_sales_value_worst) AS "Lost Sales Value ₹ (Worst)",
        sum(inventory_value_change) AS "Inventory Value Change ₹"
    FROM series_impact
) UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS(*)))
