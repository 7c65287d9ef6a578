-- hospital sales credited to each covering representative
WITH r AS (SELECT DISTINCT insid, brandcode, citycode, provincecode, mr_code FROM ({{dim_report_line}}) rl
           WHERE mr_code IS NOT NULL)
SELECT r.mr_code, CAST(sum(f.amount) AS DECIMAL(30,4)) AS amount, count(*) AS "rows"
FROM fact_cpa f JOIN r ON f.insid = r.insid AND f.brandcode = r.brandcode AND f.citycode = r.citycode
                      AND f.provincecode = r.provincecode
GROUP BY r.mr_code
