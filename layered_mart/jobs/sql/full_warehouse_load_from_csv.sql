WITH orders AS (
    SELECT * FROM csv_records WHERE well_formed AND order_src_id IS NOT NULL AND order_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_entity, order_src_id ORDER BY file_name DESC, line_no DESC) = 1
), clean AS (
    SELECT * FROM orders
    WHERE order_dt > DATE '1900-01-01'
      AND product_src_id IS NOT NULL AND buyer_src_id IS NOT NULL AND branch_src_id IS NOT NULL
)
SELECT 'core_geo' AS table_name, count(*) AS rows_inserted FROM (
    SELECT coalesce(CASE WHEN source_entity = 'GLOBAL' THEN location END, 'N/A'),
           coalesce(CASE WHEN source_entity = 'GLOBAL' THEN state ELSE location END, 'N/A')
    FROM clean EXCEPT SELECT country, city FROM core_geo)
UNION ALL SELECT 'core_supplier', count(*) FROM (
    SELECT coalesce(supplier_name, 'N/A'), coalesce(supplier_country, 'N/A') FROM clean
    EXCEPT SELECT supplier_name, supplier_country FROM core_supplier)
UNION ALL SELECT 'core_buyer', count(*) FROM (SELECT buyer_src_id FROM clean EXCEPT SELECT buyer_src_id FROM core_buyer)
UNION ALL SELECT 'core_branch', count(*) FROM (
    SELECT branch_src_id FROM clean EXCEPT SELECT branch_src_id FROM core_branch)
UNION ALL SELECT 'core_time', count(*) FROM (SELECT order_dt FROM clean EXCEPT SELECT order_date FROM core_time)
UNION ALL SELECT 'core_fact', count(*) FROM (
    SELECT order_src_id, order_dt FROM clean WHERE sales_price + revenue + product_cost + profit IS NOT NULL
    EXCEPT SELECT order_id, order_dt FROM core_fact)
