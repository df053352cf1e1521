-- uses: fact_sales
WITH means AS (
    SELECT flag, flag_value, count(units_sold) AS observed_rows, avg(units_sold) AS avg_units
    FROM fact_sales UNPIVOT (flag_value FOR flag IN (promo_flag, holiday_flag))
    GROUP BY ALL
)
SELECT means.*, means.avg_units / nullif(regular.avg_units, 0) AS uplift_ratio
FROM means LEFT JOIN means AS regular ON regular.flag = means.flag AND regular.flag_value = 0
