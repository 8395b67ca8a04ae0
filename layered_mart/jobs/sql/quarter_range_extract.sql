SELECT order_dt, source_entity, date_trunc('quarter', order_dt)::DATE AS order_quarter, count(*) AS fact_rows,
       sum(revenue)::DECIMAL(20, 2) AS revenue, sum(profit)::DECIMAL(20, 2) AS profit
FROM core_fact WHERE order_dt BETWEEN DATE '2023-02-15' AND DATE '2023-08-14'
GROUP BY ALL
