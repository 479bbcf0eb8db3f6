WITH views AS (
    SELECT *, lead(epoch_us(hit_time)) OVER in_order - epoch_us(hit_time) AS micros
    FROM reportable_hits
    WHERE is_pageview
    WINDOW in_order AS (
        PARTITION BY client_id, day_of_data_capture, session_id ORDER BY hit_position)
)
SELECT client_id, day_of_data_capture, session_id, date_hour_minute,
       coalesce(sum(micros), 0) / 1e6 AS time_on_page, count(*) AS pageviews
FROM views
GROUP BY ALL
