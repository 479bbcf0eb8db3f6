SELECT client_id, day_of_data_capture, session_id,
       (max(epoch_us(hit_time)) - min(epoch_us(hit_time))) / 1e6 AS session_duration,
       count(DISTINCT page_path) FILTER (is_pageview) AS unique_page_views,
       count(*) FILTER (is_purchase) AS transactions,
       sum(cents) / 100 AS transaction_revenue,
       list_unique(flatten(list(if(is_purchase, [p.name FOR p IN products], []))))::BIGINT
           AS unique_purchases
FROM reportable_hits
GROUP BY client_id, day_of_data_capture, session_id
