WITH checked AS (
    SELECT *, coalesce(json_array_length(report, '$.data.rows'), 0) AS entries,
           (report ->> 'nextPageToken') <> '' AND NOT EXISTS (
               SELECT 1 FROM report_pages AS other
               WHERE other.pull_id = page.pull_id
                 AND other.page_token = (report ->> 'nextPageToken')
           ) AS dangling
    FROM opened_pages AS page
)
SELECT pull_id,
       arg_min(report_type, page_id) AS report_type,
       arg_min(day_of_data_capture, page_id) AS day_of_data_capture,
       count(*) AS pages,
       count(*) - count(report) AS unreadable_pages,
       sum(entries)::BIGINT AS records,
       CASE WHEN unreadable_pages > 0 THEN 'broken'
            WHEN count(page_token) = count(*) OR bool_or(dangling) THEN 'cut_short'
            WHEN records = 0 THEN 'empty'
            ELSE 'complete' END AS status
FROM checked
GROUP BY pull_id
