WITH used AS (
    SELECT table_name, column_name, missing_id
    FROM (SELECT 'core_fact' AS table_name, * FROM core_fact UNION ALL SELECT 'mart_fact', * FROM mart_fact)
    UNPIVOT (missing_id FOR column_name IN (product_id, supplier_id, buyer_id, branch_id, geo_id, time_id))
    UNION ALL SELECT 'core_product', 'supplier_id', supplier_id FROM core_product
)
SELECT *, count(*) AS row_count FROM used
WHERE CASE column_name
    WHEN 'product_id' THEN missing_id NOT IN (SELECT product_id FROM core_product)
    WHEN 'supplier_id' THEN missing_id NOT IN (SELECT supplier_id FROM core_supplier)
    WHEN 'buyer_id' THEN missing_id NOT IN (SELECT buyer_id FROM core_buyer)
    WHEN 'branch_id' THEN missing_id NOT IN (SELECT branch_id FROM core_branch)
    WHEN 'geo_id' THEN missing_id NOT IN (SELECT geo_id FROM core_geo)
    WHEN 'time_id' THEN missing_id NOT IN (SELECT time_id FROM core_time) END
GROUP BY ALL
