-- representative-months whose org rows name exactly one district
SELECT ym, mr_code, max(dsm_code) AS dsm_code, count(*) AS "rows" FROM dim_org
GROUP BY ym, mr_code HAVING count(DISTINCT dsm_code) = 1
