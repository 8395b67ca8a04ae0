WITH incoming AS (
    SELECT product_src_id, dim_category, dim_supplier_name, dim_supplier_country
    FROM feed_lines WHERE product_src_id IS NOT NULL AND order_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_src_id
                               ORDER BY order_dt DESC, line_id DESC, source_entity = 'LOCAL' DESC) = 1
), standing AS (
    SELECT *, CASE
        WHEN dim_category IS NULL OR end_dt IS DISTINCT FROM DATE '9999-12-31' THEN 'kept'
        WHEN product_id < max(product_id) OVER (PARTITION BY product_src_id, end_dt) THEN 'closed'
        WHEN product_category = dim_category AND supplier_name = dim_supplier_name
             AND supplier_country = dim_supplier_country THEN 'kept'
        WHEN start_dt >= DATE '2025-01-01' THEN 'overwritten'
        ELSE 'closed' END AS action
    FROM core_product LEFT JOIN core_supplier USING (supplier_id) LEFT JOIN incoming USING (product_src_id)
)
SELECT product_src_id,
       CASE action WHEN 'overwritten' THEN dim_category ELSE product_category END AS product_category,
       CASE action WHEN 'overwritten' THEN dim_supplier_name ELSE supplier_name END AS supplier_name,
       CASE action WHEN 'overwritten' THEN dim_supplier_country ELSE supplier_country END AS supplier_country,
       start_dt,
       CASE action WHEN 'closed' THEN DATE '2024-12-31' ELSE end_dt END AS end_dt,
       CASE action WHEN 'closed' THEN 'N' ELSE is_active END AS is_active, action
FROM standing
UNION ALL
SELECT *, DATE '2025-01-01', DATE '9999-12-31', 'Y', 'inserted'
FROM incoming
WHERE product_src_id NOT IN (SELECT product_src_id FROM standing WHERE end_dt = DATE '9999-12-31' AND action <> 'closed')
