-- The lines of both feeds. The dim_ columns hold the texts under which the dimensions know a line's members.
SELECT *,
       CASE WHEN source_entity = 'LOCAL' THEN 'N/A' ELSE coalesce(location, 'N/A') END AS dim_country,
       coalesce(CASE WHEN source_entity = 'LOCAL' THEN location ELSE state END, 'N/A') AS dim_city,
       coalesce(product_category, 'N/A') AS dim_category,
       coalesce(supplier_name, 'N/A') AS dim_supplier_name,
       coalesce(supplier_country, 'N/A') AS dim_supplier_country,
       product_src_id IS NOT NULL AND buyer_src_id IS NOT NULL AND branch_src_id IS NOT NULL AS has_ids,
       sales_price IS NOT NULL AND revenue IS NOT NULL AND product_cost IS NOT NULL AND profit IS NOT NULL AS has_amounts
FROM (SELECT 'LOCAL' AS source_entity, * FROM local_feed UNION ALL SELECT 'GLOBAL', * FROM global_feed)
