-- uses: clean_products
SELECT * EXCLUDE row_no FROM clean_products QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY row_no) = 1
