-- tasks whose latest run is neither RUNNING nor SUCCESS
WITH latest AS (SELECT *, row_number() OVER (PARTITION BY task_name ORDER BY start_date DESC NULLS FIRST, id DESC) AS place
                FROM fact_task_details WHERE task_name IS NOT NULL)
SELECT dag_name, task_name, run_id, start_date, status FROM latest
WHERE place = 1 AND upper(status) NOT IN ('RUNNING', 'SUCCESS')
