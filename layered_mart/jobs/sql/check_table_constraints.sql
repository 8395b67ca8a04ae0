WITH cells AS (
    SELECT 'core_geo' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM core_geo WHERE geo_id <> -1)
    UNPIVOT INCLUDE NULLS (cell FOR column_names IN (*))
    UNION ALL SELECT 'core_supplier', * FROM (SELECT COLUMNS(*)::VARCHAR FROM core_supplier WHERE supplier_id <> -1)
    UNPIVOT INCLUDE NULLS (cell FOR column_names IN (*))
    UNION ALL SELECT 'core_buyer', * FROM (SELECT COLUMNS(*)::VARCHAR FROM core_buyer WHERE buyer_id <> -1)
    UNPIVOT INCLUDE NULLS (cell FOR column_names IN (*))
    UNION ALL SELECT 'core_branch', * FROM (SELECT COLUMNS(*)::VARCHAR FROM core_branch WHERE branch_id <> -1)
    UNPIVOT INCLUDE NULLS (cell FOR column_names IN (*))
    UNION ALL SELECT 'core_product', * FROM (SELECT COLUMNS(*)::VARCHAR FROM core_product WHERE product_id <> -1)
    UNPIVOT INCLUDE NULLS (cell FOR column_names IN (*))
    UNION ALL SELECT 'core_time', * FROM (SELECT COLUMNS(*)::VARCHAR FROM core_time WHERE time_id <> -1)
    UNPIVOT INCLUDE NULLS (cell FOR column_names IN (*))
    UNION ALL SELECT 'core_fact', * FROM (SELECT COLUMNS(*)::VARCHAR FROM core_fact)
    UNPIVOT INCLUDE NULLS (cell FOR column_names IN (*))
    UNION ALL SELECT 'mart_fact', * FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_fact)
    UNPIVOT INCLUDE NULLS (cell FOR column_names IN (*))
), declared AS (
    SELECT table_name, column_name AS column_names,
           column_name NOT IN ('supplier_rating', 'buyer_country', 'end_dt', 'insert_dt', 'last_updated',
                               'shipping_type', 'shipping_cost') AS is_required,
           ordinal_position = 1
               OR column_name IN ('supplier_src_id', 'buyer_src_id', 'branch_src_id', 'order_date') AS is_unique,
           CASE WHEN ends_with(column_name, '_name') THEN 255
                WHEN data_type = 'VARCHAR' AND column_name NOT IN ('branch_region', 'is_active', 'shipping_type')
                THEN 50 END AS longest
    FROM information_schema.columns WHERE starts_with(table_name, 'core_') OR table_name = 'mart_fact'
), counted AS (
    SELECT *, coalesce(n, 0) AS copies
    FROM declared LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_names)
), judged AS (
    SELECT table_name, 'required' AS rule_name, column_names, copies, cell IS NULL AS broken
    FROM counted WHERE is_required
    UNION ALL SELECT table_name, 'unique', column_names, copies, copies > 1 FROM counted WHERE is_unique
    UNION ALL SELECT table_name, 'length', column_names, copies, length(cell) > longest FROM counted WHERE longest > 0
    UNION ALL SELECT table_name, 'range', column_names, copies, try_cast(cell AS DOUBLE) NOT BETWEEN 1 AND 5
              FROM counted WHERE column_names = 'supplier_rating'
)
SELECT table_name, rule_name, column_names, coalesce(sum(copies) FILTER (broken), 0)::BIGINT AS broken_rows
FROM judged GROUP BY ALL
UNION ALL SELECT 'core_geo', 'unique', 'country,city', count(*)
          FROM (FROM core_geo QUALIFY count(*) OVER (PARTITION BY country, city) > 1)
UNION ALL SELECT 'core_supplier', 'unique', 'supplier_name,supplier_country', count(*)
          FROM (FROM core_supplier QUALIFY count(*) OVER (PARTITION BY supplier_name, supplier_country) > 1)
UNION ALL SELECT 'core_fact', 'unique', 'order_id,order_dt', count(*)
          FROM (FROM core_fact QUALIFY count(*) OVER (PARTITION BY order_id, order_dt) > 1)
UNION ALL SELECT 'mart_fact', 'unique', 'order_id,order_dt', count(*)
          FROM (FROM mart_fact QUALIFY count(*) OVER (PARTITION BY order_id, order_dt) > 1)
