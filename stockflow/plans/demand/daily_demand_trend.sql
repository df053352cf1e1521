-- uses: fact_sales
SELECT date, coalesce(sum(units_sold), 0) AS units_sold FROM fact_sales GROUP BY date
