WITH stages AS (
    SELECT unnest(['all_visits', 'product_view', 'add_to_cart', 'checkout_with_add_to_cart',
                   'checkout_without_add_to_cart', 'transaction']) AS stage_name
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY stage_name ORDER BY score)
              + (count(*) OVER (PARTITION BY stage_name, score) - 1) / 2 AS mean_rank
    FROM judged_scores
)
SELECT stage_name,
       count(*) FILTER (score > 0.5 AND positive) AS true_positives,
       count(*) FILTER (score > 0.5 AND NOT positive) AS false_positives,
       count(*) FILTER (score <= 0.5 AND positive) AS false_negatives,
       count(*) FILTER (score <= 0.5 AND NOT positive) AS true_negatives,
       (avg(mean_rank) FILTER (positive) - (true_positives + false_negatives + 1) / 2)
           / nullif(false_positives + true_negatives, 0) AS auc
FROM stages LEFT JOIN ranked USING (stage_name)
GROUP BY stage_name
