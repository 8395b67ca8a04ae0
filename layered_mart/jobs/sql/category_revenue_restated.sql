SELECT year(order_dt)::INT AS order_year, product_category AS recorded_category,
       coalesce(open_category, product_category) AS current_category,
       count(DISTINCT product_src_id) AS products, count(*) AS fact_rows, sum(revenue)::DECIMAL(20, 2) AS revenue
FROM mart_fact
JOIN core_product USING (product_id)
LEFT JOIN (SELECT product_src_id, arg_max(product_category, product_id) AS open_category
           FROM core_product WHERE end_dt = DATE '9999-12-31' GROUP BY ALL) USING (product_src_id)
GROUP BY ALL
