-- distinct IMS city sales with the city key; the city becomes the IMS city code
SELECT md5(ym || defined_mkt || citycode || brandcode || product || flag_aspen || focuscompegrp || molecule
           || corp || manufactory || package || pack_size || nfci_code || nfci_description) AS key_city,
       ym, defined_mkt, citycode AS ims_citycode, brandcode, product, flag_aspen, focuscompegrp, molecule, corp,
       manufactory, package, pack_size, nfci_code, nfci_description, imscity_amount, imscity_qty, etl_timestamp
FROM (SELECT DISTINCT * FROM fact_ims_city) d
