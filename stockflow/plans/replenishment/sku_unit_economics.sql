-- uses: fact_sales
SELECT
    sku_id,
    avg(revenue / units_sold) FILTER (units_sold > 0) AS unit_price,
    avg(margin_proxy) AS mean_margin,
    unit_price * (1 - mean_margin) AS unit_cost,
    (round_even(sum(margin_proxy) * 1000, 0) / 1000) / nullif(round_even(sum(revenue) * 1000, 0) / 1000, 0) AS margin_rate,
    unit_price * (1 - margin_rate) AS unit_cost_by_rate
FROM fact_sales GROUP BY sku_id
