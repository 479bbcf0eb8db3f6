SELECT request_id, shown.client_id, message, hit_id AS purchase_hit_id,
       (epoch_us(hit_time) - epoch_us(tstamp)) / 1e6 AS seconds_to_purchase
FROM decide_page_messages AS shown
JOIN answered_requests USING (request_id)
LEFT JOIN (SELECT * FROM distinct_hits WHERE shop_action = 'purchase') AS bought
    ON bought.client_id = shown.client_id
    AND epoch_us(hit_time) BETWEEN epoch_us(tstamp) AND epoch_us(tstamp) + 1_800_000_000
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY hit_time, hit_id) = 1
