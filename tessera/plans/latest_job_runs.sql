-- each job's runs at its greatest update time, for registered pipelines
WITH m AS (SELECT job_name, max(last_update_date) AS mx FROM fact_job_details
           WHERE job_name IS NOT NULL GROUP BY job_name)
SELECT f.id, f.dag_name, f.job_name, f.run_id, f.job_status, f.last_update_date
FROM fact_job_details f
JOIN m ON f.job_name = m.job_name AND f.last_update_date = m.mx
JOIN dim_dag d ON d.dag_name = f.dag_name
