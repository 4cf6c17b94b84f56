-- In the lowered text, capital A and Z mark where each word begins and ends.
WITH texts AS (
    SELECT line_id, 'motivo_compra' AS source_column, motivo_compra AS raw_text FROM purchases
    UNION
    SELECT line_id, 'item_material_o_servicio', item_material_o_servicio FROM purchases
),
marked AS (
    SELECT
        line_id, source_column,
        trim(regexp_replace(lower(raw_text), '[\t-\r\x1c-\x1f\x85\pZ]', ' ', 'g'), ' ') AS lowered,
        regexp_replace(lowered, '[\pL\pN_]+', 'A\0Z', 'g') AS body
    FROM texts
),
searches AS (
    SELECT
        line_id, source_column, 'date' AS ref_kind,
        regexp_extract_all(body, 'A\d{1,2}Z[-/]A\d{1,2}Z[-/]A\d{2,4}Z') AS matches
    FROM marked
    UNION ALL SELECT line_id, source_column, 'equipment', regexp_extract_all(body, 'A[a-z]{2}Z-A\d{1,3}Z') FROM marked
    UNION ALL SELECT line_id, source_column, 'order', regexp_extract_all(body, 'A[mr]\d{7,}Z') FROM marked
    UNION ALL SELECT line_id, source_column, 'quantity', regexp_extract_all(lowered, '^(\d+) ', 1) FROM marked
),
found AS (
    SELECT
        line_id, source_column, ref_kind, generate_subscripts(matches, 1)::INT AS ref_no,
        upper(regexp_replace(unnest(matches), '[AZ]', '', 'g')) AS ref_text
    FROM searches
),
parted AS (
    SELECT
        *, regexp_split_to_array(ref_text, '[-/]') AS parts,
        try_cast(parts[3] AS INT) + if(length(parts[3]) = 2, 2000, 0) AS full_year
    FROM found
)
SELECT
    line_id, source_column, ref_kind, ref_no, ref_text,
    if(full_year >= 1900, try_cast(concat_ws('-', full_year, parts[2], parts[1]) AS DATE), NULL) AS ref_date
FROM parted
