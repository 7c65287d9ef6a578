-- active direct successors of pipelines whose latest run succeeded
WITH latest AS ({{latest_pipeline_runs}}),
fin AS (SELECT dag_name FROM latest WHERE lower(status) = 'success')
SELECT DISTINCT e.dependency_dag_name AS finished_dag, e.dag_name
FROM dim_dag_dependence e JOIN fin ON e.dependency_dag_name = fin.dag_name
WHERE e.is_active = 'Y' AND e.dag_name <> 'dag_stop'
