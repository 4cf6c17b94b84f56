SELECT
    nombre_faena, given_reason AS reason, (sum(count(*)) OVER (PARTITION BY nombre_faena))::BIGINT AS n_given,
    count(*) AS approx_count
FROM ${reschedule_rows}
WHERE given_reason IS NOT NULL
GROUP BY nombre_faena, given_reason
QUALIFY 100 * approx_count >= n_given
