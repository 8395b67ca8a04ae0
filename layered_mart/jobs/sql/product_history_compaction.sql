WITH kept AS (
    SELECT * FROM core_product QUALIFY product_id = max(product_id) OVER (PARTITION BY product_src_id, start_dt)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_src_id ORDER BY start_dt)
            - row_number() OVER (PARTITION BY product_src_id, product_category, supplier_id ORDER BY start_dt) AS island
    FROM kept
), merged AS (
    SELECT arg_min(product_id, start_dt) AS product_id, product_src_id, product_category, supplier_id,
           min(start_dt) AS start_dt, count(*) AS merged_versions
    FROM islands GROUP BY product_src_id, product_category, supplier_id, island
)
SELECT * EXCLUDE (merged_versions), coalesce(lead(start_dt) OVER timeline - 1, DATE '9999-12-31') AS end_dt,
       CASE WHEN lead(start_dt) OVER timeline IS NULL THEN 'Y' ELSE 'N' END AS is_active, merged_versions
FROM merged WINDOW timeline AS (PARTITION BY product_src_id ORDER BY start_dt)
