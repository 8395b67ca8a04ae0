SELECT cal_year, cal_quarter, source_entity, product_category, count(*) AS fact_rows,
       sum(f.revenue)::DECIMAL(20, 2) AS revenue, sum(product_cost)::DECIMAL(20, 2) AS product_cost,
       sum(f.profit)::DECIMAL(20, 2) AS profit, sum(f.profit)::DOUBLE / nullif(sum(f.revenue), 0)::DOUBLE AS margin
FROM mart_fact f LEFT JOIN core_time USING (time_id) LEFT JOIN core_product USING (product_id)
GROUP BY ALL
