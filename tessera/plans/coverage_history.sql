-- unbroken runs of months per hospital, brand and representative
WITH months AS (
    SELECT DISTINCT insid_aspen, upper(brandcode) AS brandcode, mr_code, ym,
           CAST(ym[1:4] AS INT) * 12 + CAST(ym[5:6] AS INT) AS number
    FROM dim_territory
    WHERE regexp_full_match(ym, '[0-9]{4}(0[1-9]|1[0-2])') AND insid_aspen IS NOT NULL AND brandcode IS NOT NULL AND mr_code IS NOT NULL)
SELECT s.insid_aspen, s.brandcode, s.mr_code, s.ym AS valid_from,
       nullif(min(e.ym), (SELECT max(ym) FROM months)) AS valid_to, CAST(min(e.number) - s.number + 1 AS INT) AS months
FROM (SELECT * FROM months a WHERE NOT EXISTS (SELECT 1 FROM months b WHERE b.insid_aspen = a.insid_aspen
      AND b.brandcode = a.brandcode AND b.mr_code = a.mr_code AND b.number = a.number - 1)) s
JOIN (SELECT * FROM months a WHERE NOT EXISTS (SELECT 1 FROM months b WHERE b.insid_aspen = a.insid_aspen
      AND b.brandcode = a.brandcode AND b.mr_code = a.mr_code AND b.number = a.number + 1)) e
  ON e.insid_aspen = s.insid_aspen AND e.brandcode = s.brandcode AND e.mr_code = s.mr_code AND e.number >= s.number
GROUP BY s.insid_aspen, s.brandcode, s.mr_code, s.ym, s.number
