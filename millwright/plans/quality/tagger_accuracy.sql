WITH reviewed AS (
    SELECT item_term, item_label
    FROM ${tagged_lines} JOIN purchase_reviews USING (line_id)
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY review_id DESC) = 1
)
SELECT
    term,
    count(*) FILTER (item_term = term) AS n_predicted,
    count(*) FILTER (item_label = term) AS n_labelled,
    count(*) FILTER (item_term = item_label) AS n_agreed,
    n_agreed / nullif(n_predicted, 0) AS precision_rate,
    n_agreed / nullif(n_labelled, 0) AS recall_rate
FROM (SELECT item_term AS term FROM reviewed UNION SELECT item_label FROM reviewed)
JOIN reviewed ON term IN (item_term, item_label)
GROUP BY term
