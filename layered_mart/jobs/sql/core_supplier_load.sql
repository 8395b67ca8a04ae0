SELECT * EXCLUDE (supplier_id), false AS is_new FROM core_supplier
UNION ALL
SELECT dim_supplier_name || '-' || dim_supplier_country, dim_supplier_name, dim_supplier_country,
       max(supplier_rating) FILTER (supplier_rating BETWEEN 1 AND 5), TIMESTAMP '2025-01-01', true
FROM feed_lines
ANTI JOIN core_supplier s ON s.supplier_name = dim_supplier_name AND s.supplier_country = dim_supplier_country
GROUP BY dim_supplier_name, dim_supplier_country
