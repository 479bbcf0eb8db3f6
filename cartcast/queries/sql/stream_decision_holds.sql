WITH RECURSIVE page_calls AS (
    SELECT request_id, client_id, tstamp, decision, epoch_us(tstamp) AS starts,
           starts + 7_200_000_000 AS ends
    FROM decide_page_messages JOIN answered_requests USING (request_id)
), holds AS (
    (SELECT *
     FROM page_calls
     QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY starts, request_id) = 1)
    UNION ALL
    (SELECT later.*
     FROM holds JOIN page_calls AS later
         ON later.client_id = holds.client_id AND later.starts >= holds.ends
     QUALIFY row_number() OVER (
         PARTITION BY later.client_id ORDER BY later.starts, later.request_id) = 1)
)
SELECT holds.request_id, client_id, holds.tstamp AS opened_at, holds.decision, count(*) AS calls
FROM holds JOIN page_calls USING (client_id)
WHERE page_calls.starts >= holds.starts AND page_calls.starts < holds.ends
GROUP BY ALL
