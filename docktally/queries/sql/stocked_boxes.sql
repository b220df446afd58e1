SELECT 'stock' AS catalog, * FROM box_catalog
