WITH orders AS (SELECT numero_otm, n_reschedules FROM ${order_first_rows} WHERE numero_otm LIKE 'M%')
SELECT
    item_term, count(*) AS n_orders, count(*) FILTER (n_reschedules > 0) AS n_rescheduled,
    n_rescheduled / n_orders AS reschedule_rate, median(n_reschedules) AS median_reschedules,
    reschedule_rate / (SELECT nullif(avg((n_reschedules > 0)::INT), 0) FROM orders) AS rate_ratio
FROM (SELECT DISTINCT numero_otm, item_term FROM ${tagged_lines} WHERE item_term IS NOT NULL)
JOIN orders USING (numero_otm)
GROUP BY item_term
