-- hospital sales in months without a territory for the hospital and brand
WITH cov AS (SELECT DISTINCT p.insid, t.ym, t.brandcode FROM dim_party p
             JOIN dim_territory t ON t.insid_aspen = p.insid_aspen)
SELECT f.ym, f.brandcode, CAST(sum(f.amount) AS DECIMAL(30,4)) AS amount, count(*) AS "rows"
FROM fact_cpa f
WHERE NOT EXISTS (SELECT 1 FROM cov WHERE cov.insid = f.insid AND cov.ym = f.ym AND cov.brandcode = f.brandcode)
GROUP BY f.ym, f.brandcode
