SELECT to_timestamp(floor(epoch(tstamp) / 3600) * 3600) AS hour_start,
       count(*) AS requests,
       count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'not_found') AS not_found,
       count(*) FILTER (status = 'invalid_id') AS invalid_id,
       count(*) FILTER (status = 'unauthorized') AS unauthorized,
       count(DISTINCT requested_id) FILTER (status IN ('ok', 'not_found')) AS clients
FROM answered_requests
GROUP BY ALL
