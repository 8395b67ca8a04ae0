WITH clean AS (SELECT * FROM feed_orders WHERE has_ids AND order_dt > DATE '1900-01-01')
SELECT 'source_local' AS table_name, count(*) AS row_count FROM feed_orders WHERE source_entity = 'LOCAL'
UNION ALL SELECT 'source_global', count(*) FROM feed_orders WHERE source_entity = 'GLOBAL'
UNION ALL SELECT 'clean_local', count(*) FROM clean WHERE source_entity = 'LOCAL'
UNION ALL SELECT 'clean_global', count(*) FROM clean WHERE source_entity = 'GLOBAL'
UNION ALL SELECT 'core_geo', count(DISTINCT (dim_country, dim_city)) FROM clean
UNION ALL SELECT 'core_supplier', count(DISTINCT (dim_supplier_name, dim_supplier_country)) FROM clean
UNION ALL SELECT 'core_product', count(DISTINCT product_src_id) FROM clean
UNION ALL SELECT 'core_buyer', count(DISTINCT buyer_src_id) FROM clean
UNION ALL SELECT 'core_branch', count(DISTINCT branch_src_id) FROM clean
UNION ALL SELECT 'core_time', count(DISTINCT order_dt) FROM clean
UNION ALL SELECT unnest(['core_fact', 'mart_fact']), count(DISTINCT (order_src_id, order_dt)) FROM clean WHERE has_amounts
