SELECT procedure_name, count(*) AS entries, count(*) FILTER (status = 'SUCCESS') AS successes,
       count(*) FILTER (starts_with(status, 'FAILED')) AS failures, count(*) FILTER (status = 'STARTED') AS hanging,
       coalesce(sum(rows_inserted) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_inserted,
       max(execution_time) FILTER (status = 'SUCCESS') AS last_success_time
FROM (SELECT *, upper(trim(status_message, ' ')) AS status FROM run_log)
GROUP BY procedure_name
