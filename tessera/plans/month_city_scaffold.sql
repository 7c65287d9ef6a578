-- every observed month (hospital or city feed, as stored, NULL included) with every IMS city and the sentinel
WITH months AS (SELECT ym FROM fact_cpa UNION SELECT ym FROM fact_ims_city),
cities AS (SELECT citycode FROM fact_ims_city UNION SELECT 'NoIMSCity')
SELECT m.ym, c.citycode FROM months m CROSS JOIN cities c
