-- Each page with its first report, which is null if the page is unreadable.
SELECT *, nullif(try_cast(body AS JSON) -> '$.reports[0]', 'null') AS report FROM report_pages
