-- The sound session records of all days.
SELECT client_id, day_of_data_capture, session_id,
       texts['ga:searchUsed'] AS search_used,
       numbers['ga:sessionDuration'] AS session_duration,
       numbers['ga:uniquePageviews'] AS unique_page_views,
       numbers['ga:transactions'] AS transactions,
       numbers['ga:transactionRevenue'] AS transaction_revenue,
       numbers['ga:uniquePurchases'] AS unique_purchases,
       numbers['ga:daysSinceLastSession'] AS days_since_last_session,
       numbers['ga:searchResultViews'] AS search_result_views,
       numbers['ga:searchUniques'] AS search_uniques,
       numbers['ga:searchDepth'] AS search_depth,
       numbers['ga:searchRefinements'] AS search_refinements
FROM checked_records
WHERE entity = 'sessions' AND reason IS NULL
