-- uses: kpi_rollup, clean_sales_rows
WITH recorded AS (
    SELECT
        left(sku_id, 3) AS member,
        sum(true_demand_units) AS wanted,
        sum(greatest(true_demand_units - units_sold, 0)) AS missed
    FROM clean_sales_rows WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT
    member AS category, lost_sales_units AS proxy_lost_units, fill_rate AS proxy_fill_rate,
    coalesce(wanted, 0) AS true_demand_units, coalesce(missed, 0) AS true_lost_units,
    1 - missed / nullif(wanted, 0) AS true_fill_rate
FROM kpi_rollup LEFT JOIN recorded USING (member)
WHERE level = 'category'
