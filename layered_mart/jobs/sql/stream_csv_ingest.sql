SELECT file_name, count(*) FILTER (well_formed) AS landed_rows, count(*) FILTER (NOT well_formed) AS rejected_rows,
       coalesce(sum(revenue) FILTER (well_formed), 0)::DECIMAL(20, 2) AS revenue,
       max(order_dt) FILTER (well_formed) AS last_order_date
FROM csv_records GROUP BY file_name
