WITH measured AS (
    SELECT *, nullif(concat_ws(',',
               CASE WHEN length(dim_city) > 50 THEN 'city' END,
               CASE WHEN length(dim_country) > 50 THEN 'country' END,
               CASE WHEN length(dim_category) > 50 THEN 'product_category' END,
               CASE WHEN length(dim_supplier_country) > 50 THEN 'supplier_country' END,
               CASE WHEN length(dim_supplier_name) > 255 THEN 'supplier_name' END,
               CASE WHEN length(dim_supplier_name || '-' || dim_supplier_country) > 50 THEN 'supplier_src_id' END
           ), '') AS long_columns
    FROM feed_orders
), judged AS (
    SELECT *, CASE WHEN order_dt <= DATE '1900-01-01' THEN 'too_early' WHEN NOT has_ids THEN 'missing_id'
                   WHEN long_columns IS NOT NULL THEN 'too_long' WHEN NOT has_amounts THEN 'missing_amount' END AS fault
    FROM measured
)
SELECT source_entity, order_src_id AS order_id, order_dt, revenue,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN source_entity = 'GLOBAL' AND count(*) OVER (PARTITION BY order_src_id, order_dt, fault) > 1
            THEN 'key_taken' ELSE 'loaded' END AS outcome,
       long_columns
FROM judged
