SELECT product_id, CASE WHEN import_export_group IN ('domestic', '国内市場向け') THEN 'domestic'
    WHEN import_export_group IN ('export', '海外市場向け') THEN 'export' END AS market
FROM item_master
