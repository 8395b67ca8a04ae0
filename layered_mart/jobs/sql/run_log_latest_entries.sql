SELECT log_id, procedure_name,
       (row_number() OVER (PARTITION BY procedure_name ORDER BY execution_time DESC NULLS LAST, log_id DESC))::INT AS recency,
       execution_time, rows_inserted, status_message
FROM run_log QUALIFY recency <= 10
