WITH clean AS (
    SELECT * FROM feed_orders WHERE has_ids AND order_dt > DATE '1900-01-01'
), facts AS (
    SELECT product_src_id FROM clean WHERE has_amounts
    QUALIFY row_number() OVER (PARTITION BY order_src_id, order_dt ORDER BY source_entity DESC) = 1
), states AS (
    SELECT *, dim_category = 'Coats' AS renamed FROM clean
    QUALIFY row_number() OVER (PARTITION BY product_src_id ORDER BY order_dt DESC, order_src_id DESC, source_entity DESC) = 1
)
SELECT product_src_id, DATE '2025-01-01' AS start_dt, IF(renamed, DATE '2025-01-31', DATE '9999-12-31') AS end_dt,
       IF(renamed, 'N', 'Y') AS is_active, dim_category AS product_category,
       dim_supplier_name AS supplier_name, dim_supplier_country AS supplier_country,
       (SELECT count(*) FROM facts f WHERE f.product_src_id = s.product_src_id) AS fact_rows
FROM states s
UNION ALL
SELECT product_src_id, DATE '2025-02-01', DATE '9999-12-31', 'Y', 'Outerwear', dim_supplier_name, dim_supplier_country, 0
FROM states WHERE renamed
