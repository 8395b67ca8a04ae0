WITH open AS (
    SELECT * FROM core_product WHERE end_dt = DATE '9999-12-31'
), dated AS (
    SELECT *, max(end_dt) OVER (PARTITION BY product_src_id ORDER BY start_dt, product_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM core_product WHERE end_dt >= start_dt
)
SELECT product_id, product_src_id, 'no_end' AS rule_name FROM core_product WHERE end_dt IS NULL
UNION ALL SELECT product_id, product_src_id, 'inverted' FROM core_product WHERE end_dt < start_dt
UNION ALL SELECT product_id, product_src_id, 'flag' FROM open WHERE is_active <> 'Y'
UNION ALL SELECT product_id, product_src_id, 'flag' FROM core_product WHERE end_dt <> DATE '9999-12-31' AND is_active <> 'N'
UNION ALL SELECT product_id, product_src_id, 'several_open' FROM open QUALIFY count(*) OVER (PARTITION BY product_src_id) > 1
UNION ALL SELECT max(product_id), product_src_id, 'none_open'
          FROM core_product ANTI JOIN open USING (product_src_id) GROUP BY product_src_id
UNION ALL SELECT product_id, product_src_id, 'overlap' FROM dated WHERE start_dt <= covered_until
UNION ALL SELECT product_id, product_src_id, 'gap' FROM dated WHERE start_dt > covered_until + 1
