-- The hits that reports count, with all their columns.
SELECT *,
       session_tag || '.' || client_id || '.' || epoch(day_of_data_capture)::BIGINT AS session_id,
       strftime(utc_time, '%Y%m%d%H%M') AS date_hour_minute,
       row_number() OVER (
           PARTITION BY client_id, day_of_data_capture, session_tag
           ORDER BY hit_time, hit_id)::INT AS hit_position,
       hit_type IS NOT DISTINCT FROM 'pageview' AS is_pageview,
       shop_action IS NOT DISTINCT FROM 'purchase' AS is_purchase,
       if(is_purchase,
          coalesce(list_sum([p.quantity::HUGEINT * p.price_cents FOR p IN products]), 0),
          0) AS cents
FROM distinct_hits
WHERE regexp_matches(client_id, '^GA[1-9]') AND session_tag IS NOT NULL
