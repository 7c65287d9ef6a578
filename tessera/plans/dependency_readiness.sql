-- ready / waiting / blocked from the latest runs of each pipeline's active upstreams
WITH latest AS ({{latest_pipeline_runs}}),
ups AS (SELECT DISTINCT dag_name, dependency_dag_name AS upstream FROM dim_dag_dependence
        WHERE is_active = 'Y' AND dependency_dag_name <> 'dag_start'),
st AS (SELECT u.dag_name, u.upstream,
              CASE WHEN l.dag_name IS NULL OR lower(l.status) = 'failed' THEN 'blocking'
                   WHEN lower(l.status) = 'success' THEN 'done' ELSE 'pending' END AS state
       FROM ups u LEFT JOIN latest l ON l.dag_name = u.upstream),
per AS (SELECT dag_name, count(*) AS n, max(CASE WHEN state = 'blocking' THEN 1 ELSE 0 END) AS b,
               max(CASE WHEN state = 'pending' THEN 1 ELSE 0 END) AS p FROM st GROUP BY dag_name)
SELECT d.dag_name, CASE WHEN per.b = 1 THEN 'blocked' WHEN per.p = 1 THEN 'waiting' ELSE 'ready' END AS readiness,
       CAST(coalesce(per.n, 0) AS BIGINT) AS upstreams
FROM (SELECT DISTINCT dag_name FROM dim_dag WHERE dag_name NOT IN ('dag_start', 'dag_stop')) d
LEFT JOIN per ON per.dag_name = d.dag_name
