SELECT *, CASE WHEN previous_category IS NULL THEN 'first'
               WHEN previous_category <> product_category AND previous_supplier_id <> supplier_id THEN 'both'
               WHEN previous_category <> product_category THEN 'category'
               WHEN previous_supplier_id <> supplier_id THEN 'supplier' ELSE 'none' END AS changed
FROM (
    SELECT product_id, product_src_id, (row_number() OVER newest_first)::INT AS recency,
           product_category, supplier_id, start_dt, end_dt, is_active,
           lead(product_category) OVER newest_first AS previous_category,
           lead(supplier_id) OVER newest_first AS previous_supplier_id
    FROM core_product WINDOW newest_first AS (PARTITION BY product_src_id ORDER BY start_dt DESC, product_id DESC)
)
