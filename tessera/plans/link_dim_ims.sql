-- month x IMS city scaffold with every product attribute combination of the month
WITH s AS ({{month_city_scaffold}}),
a AS (SELECT DISTINCT ym, defined_mkt, brandcode, product, flag_aspen, focuscompegrp, molecule, corp,
             manufactory, package, pack_size, nfci_code, nfci_description FROM fact_ims_city)
SELECT DISTINCT s.ym, s.citycode AS city_code, a.brandcode AS brand_code, a.corp, a.product, a.molecule,
       a.defined_mkt, a.focuscompegrp, a.manufactory, a.flag_aspen, a.package, a.pack_size, a.nfci_code,
       a.nfci_description
FROM s LEFT JOIN a ON s.ym = a.ym
