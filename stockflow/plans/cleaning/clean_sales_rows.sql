-- uses: typed_sales
SELECT * EXCLUDE received_at FROM typed_sales
