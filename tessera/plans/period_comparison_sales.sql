-- brand sales of each calendar month beside last year's and last month's
WITH s AS (SELECT DISTINCT ym, defined_mkt, brandcode, insid, product, focuscompegrp, molecule, manufactory,
                  flag_aspen, flag_targethp, amount, qty, citycode, drugform, route, etl_timestamp
           FROM fact_cpa WHERE brandcode IS NOT NULL),
cal AS ({{view_calendar}}),
monthly AS (SELECT ym, brandcode, sum(amount) AS amount FROM s GROUP BY ym, brandcode)
SELECT t.ym, t.brandcode, CAST(t.amount AS DECIMAL(30,4)) AS amount_ty,
       CAST(ly.amount AS DECIMAL(30,4)) AS amount_ly, CAST(lm.amount AS DECIMAL(30,4)) AS amount_lm
FROM monthly t
JOIN cal cy ON cy.ym = t.ym AND cy.datetype = 'LY'
JOIN cal cm ON cm.ym = t.ym AND cm.datetype = 'LM'
LEFT JOIN monthly ly ON ly.ym = cy.yearmonth AND ly.brandcode = t.brandcode
LEFT JOIN monthly lm ON lm.ym = cm.yearmonth AND lm.brandcode = t.brandcode
