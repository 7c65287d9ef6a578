-- IMS link with its market-link, national and city keys
SELECT md5(ym || defined_mkt || brand_code || city_code) AS key_ims,
       md5(ym || defined_mkt || brand_code || product || flag_aspen || focuscompegrp || molecule || corp
           || manufactory || package || pack_size || nfci_code || nfci_description) AS key_chpa,
       md5(ym || defined_mkt || city_code || brand_code || product || flag_aspen || focuscompegrp || molecule
           || corp || manufactory || package || pack_size || nfci_code || nfci_description) AS key_city,
       city_code AS ims_citycode, ym, defined_mkt, brand_code AS brandcode, product AS ims_product,
       flag_aspen AS ims_flag_aspen, focuscompegrp AS ims_focuscompegrp, molecule AS ims_molecule,
       corp AS ims_corp, manufactory AS ims_manufactory, package AS ims_package, pack_size AS ims_pack_size,
       nfci_code AS ims_nfci_code, nfci_description AS ims_nfci_description
FROM ({{link_dim_ims}}) l
