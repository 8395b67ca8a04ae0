WITH measurements AS (
    SELECT source_entity, line_id,
           unnest([CASE source_entity WHEN 'LOCAL' THEN 'location' ELSE 'country' END, 'region', 'product_category',
                   'supplier_name', 'supplier_country', 'supplier_src_id', 'supplier_rating']) AS column_name,
           unnest([length(location), CASE source_entity WHEN 'GLOBAL' THEN length(state) END, length(product_category),
                   length(supplier_name), length(supplier_country), length(supplier_name || '-' || supplier_country),
                   supplier_rating])::DECIMAL(12, 1) AS measured
    FROM feed_lines
)
SELECT DISTINCT * FROM measurements
WHERE CASE column_name WHEN 'supplier_rating' THEN measured NOT BETWEEN 1 AND 5
                       WHEN 'supplier_name' THEN measured > 255 ELSE measured > 50 END
