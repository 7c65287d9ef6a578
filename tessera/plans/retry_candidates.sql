-- jobs whose latest run failed with fewer than one retry so far (default limit)
WITH r AS (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY job_start_date DESC NULLS FIRST, id DESC) AS rn
           FROM fact_job_details WHERE job_name IS NOT NULL),
firstok AS (SELECT job_name, min(rn) AS ok_rn FROM r
            WHERE job_status IS NULL OR job_status NOT IN ('FAILED', 'TIMEOUT', 'ERROR') GROUP BY job_name),
latest AS (SELECT * FROM r WHERE rn = 1 AND job_status IN ('FAILED', 'TIMEOUT', 'ERROR')),
cnt AS (SELECT job_name, count(*) AS total FROM r GROUP BY job_name)
SELECT l.job_name, l.id, l.dag_name, l.task_name, l.job_status,
       CAST(coalesce(f.ok_rn - 1, c.total) - 1 AS INTEGER) AS retries
FROM latest l JOIN cnt c ON c.job_name = l.job_name LEFT JOIN firstok f ON f.job_name = l.job_name
WHERE coalesce(f.ok_rn - 1, c.total) - 1 < 1
