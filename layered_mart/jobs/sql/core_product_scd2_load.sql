WITH variants AS (
    SELECT DISTINCT product_src_id, dim_category, dim_supplier_name, dim_supplier_country
    FROM feed_lines WHERE product_src_id IS NOT NULL
), standing AS (
    SELECT p.*, supplier_name, supplier_country,
           coalesce(end_dt = DATE '9999-12-31', false) AND EXISTS (
               SELECT 1 FROM variants v
               WHERE v.product_src_id = p.product_src_id
                 AND (dim_category <> product_category OR dim_supplier_name IS DISTINCT FROM supplier_name
                      OR dim_supplier_country IS DISTINCT FROM supplier_country)) AS closes
    FROM core_product p LEFT JOIN core_supplier USING (supplier_id)
)
SELECT product_src_id, product_name, product_category, supplier_name, supplier_country, start_dt,
       CASE WHEN closes THEN DATE '2024-12-31' ELSE end_dt END AS end_dt,
       CASE WHEN closes THEN 'N' ELSE is_active END AS is_active,
       CASE WHEN closes THEN 'closed' ELSE 'kept' END AS action
FROM standing
UNION ALL
SELECT product_src_id, 'UNKNOWN', dim_category, dim_supplier_name, dim_supplier_country,
       DATE '2025-01-01', DATE '9999-12-31', 'Y', 'inserted'
FROM variants
WHERE product_src_id NOT IN (SELECT product_src_id FROM standing WHERE end_dt = DATE '9999-12-31' AND NOT closes)
