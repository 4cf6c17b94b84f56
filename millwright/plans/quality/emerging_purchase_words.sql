WITH texts AS (
    SELECT *, date_trunc('month', requested_at)::DATE AS month_start, (numero_otm, requested_at) AS request
    FROM ${line_texts}
    WHERE requested_at IS NOT NULL AND expanded IS NOT NULL AND term IS NULL
),
words AS (
    SELECT
        kind, token, min(month_start) AS first_month, count(DISTINCT line_id) AS n_lines,
        count(DISTINCT request) AS n_requests
    FROM (SELECT *, unnest(string_split(expanded, ' ')) AS token FROM texts)
    WHERE regexp_full_match(token, '\pL{3,}')
    GROUP BY kind, token
),
months AS (SELECT kind, month_start, count(DISTINCT request) AS n FROM texts GROUP BY ALL)
SELECT
    kind, token, first_month, n_lines, n_requests,
    n_requests * sum(if(month_start < first_month, n, 0)) / sum(if(month_start < first_month, 0, n)) AS expected_before
FROM words JOIN months USING (kind)
GROUP BY kind, token, first_month, n_lines, n_requests
HAVING pow(n_requests / (n_requests + expected_before), n_requests) * (SELECT count(*) FROM words) <= 0.05
