-- exact distinct hospitals per brand and month
SELECT ym, brandcode, count(DISTINCT insid) AS hospitals, count(*) AS "rows" FROM fact_cpa GROUP BY ym, brandcode
