-- uses: dashboard_extract, clean_stores
SELECT *, units_sold / nullif(units_sold + lost_sales_units, 0) AS fill_rate
FROM (
    SELECT
        date_trunc('week', date)::DATE AS week_start,
        coalesce(region, 'NAN') AS region,
        coalesce(sum(units_sold), 0) AS units_sold,
        coalesce(sum(lost_sales_units), 0) AS lost_sales_units
    FROM dashboard_extract LEFT JOIN clean_stores USING (store_id)
    GROUP BY ALL
)
