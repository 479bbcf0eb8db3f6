-- Each hit of the log once, with its time in UTC.
SELECT DISTINCT ON (hit_id)
       *, make_timestamp(epoch_us(hit_time)) AS utc_time, utc_time::DATE AS day_of_data_capture
FROM tracker_hits
