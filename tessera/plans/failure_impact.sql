-- fewest edges from each failed pipeline to every other one that it reaches
WITH RECURSIVE edges AS (
    SELECT DISTINCT dependency_dag_name AS a, dag_name AS b FROM dim_dag_dependence
    WHERE is_active = 'Y' AND dag_name NOT IN ('dag_start', 'dag_stop') AND dependency_dag_name NOT IN ('dag_start', 'dag_stop')),
walk AS (
    SELECT dag_name AS failed_dag, dag_name, 0 AS hops FROM ({{latest_pipeline_runs}}) r WHERE lower(status) = 'failed'
    UNION
    SELECT w.failed_dag, e.b, w.hops + 1 FROM walk w JOIN edges e ON e.a = w.dag_name WHERE w.hops < 100)
SELECT failed_dag, dag_name, min(hops) AS hops FROM walk WHERE dag_name <> failed_dag GROUP BY failed_dag, dag_name
