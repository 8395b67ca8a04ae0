SELECT supplier_name || '-' || supplier_country AS supplier_src_id, supplier_name, supplier_country, supplier_id,
       coalesce(feed_rows, 0) AS feed_rows
FROM (SELECT supplier_name, supplier_country, count(*) AS feed_rows FROM feed_lines GROUP BY ALL)
FULL JOIN (SELECT supplier_name, supplier_country, max(supplier_id) AS supplier_id FROM core_supplier GROUP BY ALL)
USING (supplier_name, supplier_country)
WHERE supplier_src_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY supplier_src_id) > 1
