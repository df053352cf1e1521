-- uses: inventory_risk
SELECT risk_segment, count(*) AS row_count FROM inventory_risk GROUP BY ALL
