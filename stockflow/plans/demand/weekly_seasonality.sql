-- uses: fact_sales
SELECT day_of_week, count(units_sold) AS observed_rows, avg(units_sold) AS avg_units FROM fact_sales GROUP BY ALL
