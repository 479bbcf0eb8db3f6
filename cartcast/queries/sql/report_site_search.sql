WITH marked AS (
    SELECT *, is_pageview AND search_keyword IS NOT NULL AS is_search,
           min(hit_position) FILTER (is_search)
               OVER (PARTITION BY client_id, day_of_data_capture, session_id) AS first_search
    FROM reportable_hits
), sessions AS (
    SELECT client_id, day_of_data_capture, session_id,
           coalesce(list(search_keyword ORDER BY hit_position) FILTER (is_search), []) AS keywords,
           count(*) FILTER (is_pageview AND NOT is_search AND hit_position > first_search) AS depth
    FROM marked
    GROUP BY ALL
)
SELECT client_id, day_of_data_capture, session_id,
       if(keywords = [], 'Visits Without Site Search', 'Visits With Site Search') AS search_used,
       len(keywords) AS search_result_views,
       list_unique(keywords)::BIGINT AS search_uniques,
       depth AS search_depth,
       len([n FOR n IN range(1, len(keywords)) IF keywords[n] <> keywords[n + 1]])
           AS search_refinements
FROM sessions
