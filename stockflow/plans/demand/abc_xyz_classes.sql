-- uses: fact_sales
WITH weeks AS (
    SELECT sku_id, coalesce(sum(units_sold), 0) AS units
    FROM (SELECT *, (max(date) OVER () - date) // 7 AS weeks_ago FROM fact_sales)
    GROUP BY sku_id, weeks_ago HAVING count(DISTINCT date) = 7
), steadiness AS (
    SELECT sku_id, round_even(stddev_pop(units) / avg(units) * 1000, 0) / 1000 AS weekly_variation
    FROM weeks GROUP BY sku_id HAVING avg(units) > 0
), earnings AS (
    SELECT sku_id, round_even(coalesce(sum(revenue), 0) * 1000, 0) AS earned, greatest(earned, 0) AS counted
    FROM fact_sales GROUP BY sku_id
), ranked AS (
    SELECT *, row_number() OVER best_first AS rank, sum(counted) OVER best_first AS so_far,
        nullif(sum(counted) OVER (), 0) AS overall
    FROM earnings WINDOW best_first AS (ORDER BY earned DESC, sku_id)
)
SELECT
    sku_id, earned / 1000 AS revenue, rank, so_far / overall AS cumulative_share,
    CASE WHEN (so_far - counted) / overall < 0.8 THEN 'A' WHEN (so_far - counted) / overall < 0.95 THEN 'B' ELSE 'C' END
        AS abc_class,
    weekly_variation,
    CASE WHEN weekly_variation < 0.25 THEN 'X' WHEN weekly_variation < 0.5 THEN 'Y' ELSE 'Z' END AS xyz_class
FROM ranked LEFT JOIN steadiness USING (sku_id)
