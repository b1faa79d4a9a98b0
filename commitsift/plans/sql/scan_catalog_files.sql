SELECT * FROM catalog_records
