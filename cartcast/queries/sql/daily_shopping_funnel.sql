WITH reached AS (
    SELECT client_id, day_of_data_capture, session_id, list(shopping_stage) AS stages
    FROM stage_reports
    GROUP BY ALL
), steps AS (
    SELECT *, ['PRODUCT_VIEW', 'ADD_TO_CART', 'CHECKOUT', 'TRANSACTION'] AS funnel FROM reached
)
SELECT day_of_data_capture,
       count(*) AS sessions,
       count(*) FILTER (list_has_all(stages, funnel[:1])) AS viewed,
       count(*) FILTER (list_has_all(stages, funnel[:2])) AS carted,
       count(*) FILTER (list_has_all(stages, funnel[:3])) AS checked_out,
       count(*) FILTER (list_has_all(stages, funnel)) AS bought,
       count(*) FILTER (list_contains(stages, 'TRANSACTION')) AS bought_any,
       bought_any / sessions AS conversion_rate
FROM steps
GROUP BY day_of_data_capture
