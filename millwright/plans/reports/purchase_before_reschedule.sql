WITH lines AS ${tagged_lines},
matched AS (
    SELECT
        r.src_id, r.numero_otm, count(l.line_id) AS n_earlier_lines,
        max({'requested_at': l.requested_at, 'line_id': l.line_id}).line_id AS line_id
    FROM ${reschedule_rows} r
    LEFT JOIN lines l ON l.numero_otm = r.numero_otm AND l.requested_at <= r.recorded_at
    GROUP BY r.src_id, r.numero_otm
)
SELECT matched.*, requested_at, item_term FROM matched LEFT JOIN lines USING (line_id)
