-- the smallest duration that at least p per cent of a job's timed runs do not exceed
SELECT job_name, count(*) AS runs, count(duration) AS timed_runs,
       min(duration) FILTER (rank * 100 >= 50 * timed) AS p50, min(duration) FILTER (rank * 100 >= 90 * timed) AS p90,
       min(duration) FILTER (rank * 100 >= 95 * timed) AS p95, min(duration) FILTER (rank * 100 >= 99 * timed) AS p99,
       max(duration) AS max_duration
FROM (SELECT job_name, duration, count(duration) OVER (PARTITION BY job_name) AS timed,
             row_number() OVER (PARTITION BY job_name ORDER BY duration NULLS LAST) AS rank
      FROM fact_job_details WHERE job_name IS NOT NULL) r
GROUP BY job_name
