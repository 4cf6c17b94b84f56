-- Each purchase line's part in training the item classifier, with its term by the rule.
SELECT
    line_id,
    CASE
        WHEN line_id NOT IN (SELECT line_id FROM purchase_reviews) THEN 'unlabelled'
        WHEN requested_at < DATE '2025-01-01' THEN 'train'
        ELSE 'test'
    END AS line_role,
    item_term AS rule_term
FROM ${tagged_lines}
