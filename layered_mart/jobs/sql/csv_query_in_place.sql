SELECT source_entity, coalesce(product_category, 'N/A') AS product_category, count(*) AS data_lines,
       count(DISTINCT order_src_id) AS orders, coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue,
       min(order_dt) AS first_order_date, max(order_dt) AS last_order_date
FROM (SELECT * FROM csv_records QUALIFY bool_and(well_formed) OVER (PARTITION BY source_entity, file_name))
GROUP BY 1, 2
