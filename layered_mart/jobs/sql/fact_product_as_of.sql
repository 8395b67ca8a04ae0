SELECT transaction_id, order_dt, f.product_id, v.product_id AS valid_product_id, v.product_category AS valid_category,
       CASE WHEN own.product_id IS NULL THEN 'unknown_product' WHEN v.product_id IS NULL THEN 'no_version'
            WHEN v.product_id = f.product_id THEN 'same' ELSE 'rekeyed' END AS outcome
FROM core_fact f
LEFT JOIN core_product own ON own.product_id = f.product_id
LEFT JOIN core_product v ON v.product_src_id = own.product_src_id
                        AND order_dt BETWEEN v.start_dt AND coalesce(v.end_dt, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY v.start_dt DESC, v.product_id DESC) = 1
