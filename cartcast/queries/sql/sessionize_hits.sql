WITH gaps AS (
    SELECT *, utc_time <= lag(utc_time) OVER history + INTERVAL 30 MINUTE
              AND day_of_data_capture = lag(day_of_data_capture) OVER history AS continues
    FROM distinct_hits
    WHERE client_id IS NOT NULL
    WINDOW history AS (PARTITION BY client_id ORDER BY hit_time)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY client_id ORDER BY hit_time) AS number
    FROM gaps
)
SELECT client_id, number::INT AS session_index,
       min(hit_time) AS started_at, max(hit_time) AS ended_at, count(*) AS hits,
       count(DISTINCT session_tag) AS tags, count(*) - count(session_tag) AS untagged_hits
FROM numbered
GROUP BY ALL
