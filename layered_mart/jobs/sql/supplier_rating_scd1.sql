WITH incoming AS (
    SELECT supplier_name, supplier_country, supplier_rating AS new_rating
    FROM feed_lines WHERE order_dt IS NOT NULL AND supplier_rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY supplier_name, supplier_country
                               ORDER BY order_dt DESC, line_id DESC, source_entity = 'LOCAL' DESC) = 1
), judged AS (
    SELECT *, new_rating IS NOT NULL AND new_rating IS DISTINCT FROM supplier_rating AS changed
    FROM core_supplier LEFT JOIN incoming USING (supplier_name, supplier_country)
)
SELECT supplier_id, supplier_name, supplier_country, supplier_rating AS old_rating,
       coalesce(new_rating, supplier_rating) AS supplier_rating,
       CASE WHEN changed THEN TIMESTAMP '2025-01-01' ELSE last_updated END AS last_updated, changed
FROM judged
