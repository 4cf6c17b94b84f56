WITH catalogs AS ${purchase_catalog_load},
extracted AS (
    SELECT 'reschedules' AS job_name, count(*) AS rows_extracted FROM ${reschedule_rows}
    UNION ALL
    SELECT 'purchases', count(*) FROM ${extract_purchase_pairs}
),
loaded AS (
    SELECT 'reschedules' AS job_name, 'motivo_reprogramacion' AS table_name, count(*) AS rows_loaded
    FROM ${reason_dimension}
    UNION ALL SELECT 'reschedules', 'reprogramacion_otm', count(*) FROM ${reschedule_star_load}
    UNION ALL SELECT 'purchases', 'motivo_compra', count(*) FROM catalogs WHERE catalog_name = 'motivo_compra'
    UNION ALL SELECT 'purchases', 'item', count(*) FROM catalogs WHERE catalog_name = 'item'
)
SELECT job_name, table_name, true AS succeeded, rows_extracted, rows_loaded FROM loaded JOIN extracted USING (job_name)
