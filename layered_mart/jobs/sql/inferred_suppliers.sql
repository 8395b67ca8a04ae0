SELECT dim_supplier_name || '-' || dim_supplier_country AS supplier_src_id,
       dim_supplier_name AS supplier_name, dim_supplier_country AS supplier_country,
       NULL::DECIMAL(2, 1) AS supplier_rating, count(DISTINCT product_src_id) AS waiting_products
FROM feed_lines
ANTI JOIN core_supplier s ON s.supplier_name = dim_supplier_name AND s.supplier_country = dim_supplier_country
WHERE product_src_id IS NOT NULL
GROUP BY dim_supplier_name, dim_supplier_country
