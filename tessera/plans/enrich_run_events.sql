-- job runs with the task and pipeline that their job was last registered for
WITH j AS (SELECT job_name, task_name, job_type FROM dim_job
           QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY job_id DESC) = 1),
t AS (SELECT task_name, arg_max(dag_name, task_id) AS dag_name FROM dim_task GROUP BY task_name)
SELECT e.id, t.dag_name, j.task_name, e.job_name, j.job_type, e.run_id, e.job_start_date, e.job_end_date, e.job_status,
       e.job_start_date AS insert_date, coalesce(e.job_end_date, e.job_start_date) AS last_update_date
FROM fact_job_details e JOIN j USING (job_name) JOIN t ON t.task_name = j.task_name
WHERE t.dag_name IN (SELECT dag_name FROM dim_dag)
