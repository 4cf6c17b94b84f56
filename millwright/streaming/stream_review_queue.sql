SELECT kind, expanded, count(*) AS n_lines, min(requested_at) AS first_requested, max(requested_at) AS last_requested
FROM ${line_texts}
WHERE expanded IS NOT NULL AND term IS NULL
GROUP BY ALL
