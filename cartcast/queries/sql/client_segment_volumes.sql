SELECT day_of_data_capture,
       CASE WHEN regexp_matches(client_id, '^GA[1-9]') THEN client_id[:3]
            WHEN starts_with(client_id, 'GA') THEN 'unread'
            ELSE 'unknown' END AS segment,
       count(*) AS hits,
       count(DISTINCT client_id) AS clients,
       hits / sum(hits) OVER (PARTITION BY day_of_data_capture) AS share
FROM distinct_hits
GROUP BY day_of_data_capture, segment
