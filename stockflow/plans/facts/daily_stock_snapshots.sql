-- uses: typed_snapshots
SELECT date, store_id, sku_id, row_no, on_hand_close, count(*) OVER same_day AS snapshot_count
FROM typed_snapshots
WHERE date IS NOT NULL
WINDOW same_day AS (PARTITION BY date, store_id, sku_id)
QUALIFY row_no = max(row_no) OVER same_day
