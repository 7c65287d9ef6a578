-- pipeline status from its latest job runs
WITH l AS ({{latest_job_runs}}),
per AS (SELECT dag_name, count(*) AS jobs, bool_and(coalesce(job_status = 'SUCCEEDED', false)) AS ok
        FROM l GROUP BY dag_name)
SELECT n.dag_name, CASE WHEN coalesce(per.ok, true) THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CAST(coalesce(per.jobs, 0) AS BIGINT) AS jobs
FROM (SELECT DISTINCT dag_name FROM dim_dag) n LEFT JOIN per ON per.dag_name = n.dag_name
