-- Catalog files with the language and date in their names.
SELECT
    file_id,
    folder,
    try_strptime(
        regexp_extract(file_name, '^repositories_.+_(\d{8})\.csv$', 1), '%m%d%Y'
    )::DATE AS run_date,
    CASE WHEN run_date IS NOT NULL THEN file_name[14:-14] END AS language
FROM catalog_files
