SELECT client_id, day_of_data_capture, session_id,
       min(hit_time) AS started_at, max(hit_time) AS ended_at, count(*) AS hits,
       count(*) FILTER (is_pageview) AS pageviews,
       count(*) FILTER (is_purchase) AS transactions,
       sum(cents) / 100 AS transaction_revenue,
       last(page_path ORDER BY hit_position) FILTER (is_pageview) AS exit_page
FROM reportable_hits
GROUP BY ALL
