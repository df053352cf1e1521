-- uses: replenishment_policy, clean_purchase_orders, fact_inventory
WITH on_order AS (
    SELECT store_id, sku_id, sum(order_qty) AS units
    FROM clean_purchase_orders
    WHERE order_qty > 0 AND (SELECT max(date) FROM fact_inventory) BETWEEN order_date AND expected_receipt_date - 1
    GROUP BY ALL
)
SELECT
    store_id, sku_id, on_hand_units,
    coalesce(units, 0) AS on_order_units,
    on_hand_units + on_order_units AS inventory_position,
    rop,
    round_even(greatest(order_up_to_level - inventory_position, 0), 0)::BIGINT AS order_qty
FROM replenishment_policy LEFT JOIN on_order USING (store_id, sku_id)
WHERE inventory_position < rop
