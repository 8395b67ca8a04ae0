WITH entries AS (
    SELECT *, upper(trim(status_message, ' ')) AS status FROM run_log WHERE execution_time IS NOT NULL
), complete AS (
    SELECT DISTINCT execution_time FROM entries WHERE procedure_name = 'full_load' AND status = 'SUCCESS'
), others AS (
    SELECT execution_time, count(*) AS entries, coalesce(sum(rows_inserted), 0)::BIGINT AS rows_inserted,
           max(log_id) AS log_id
    FROM entries ANTI JOIN complete USING (execution_time) GROUP BY ALL
)
SELECT o.* EXCLUDE (log_id), procedure_name AS last_procedure,
       CASE WHEN starts_with(status, 'FAILED') THEN 'failed' WHEN status = 'STARTED' THEN 'hanging' ELSE 'unknown' END
           AS outcome,
       (SELECT min(c.execution_time) FROM complete c WHERE c.execution_time > o.execution_time) AS next_complete_time
FROM others o JOIN entries e ON e.log_id = o.log_id
