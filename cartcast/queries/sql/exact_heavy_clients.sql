-- The clients that approx_heavy_clients must find, counted one by one.
SELECT client_id, count(*) AS hits, (sum(hits) OVER ())::BIGINT AS total_hits
FROM tracker_hits
WHERE client_id IS NOT NULL
GROUP BY client_id
QUALIFY hits * 1000 > total_hits
