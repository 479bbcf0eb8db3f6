-- Every stored record of all days with its wanted fields, or with the reason to reject it.
WITH wanted (entity, text_fields, number_fields) AS (
    VALUES
        ('users', ['deviceCategory', 'browser'], ['revenuePerUser', 'transactionsPerUser']),
        ('sessions', ['searchUsed'],
         ['sessionDuration', 'uniquePageviews', 'transactions', 'transactionRevenue',
          'uniquePurchases', 'daysSinceLastSession', 'searchResultViews', 'searchUniques',
          'searchDepth', 'searchRefinements']),
        ('hits', [], ['timeOnPage']),
        ('products', [],
         ['productDetailViews', 'cartToDetailRate', 'itemQuantity', 'itemRevenue',
          'productAddsToCart', 'productCheckouts', 'quantityAddedToCart'])
), asked AS (
    SELECT entity, client_id, day_of_data_capture, session_id, detail,
           dimension_names IS NULL OR metric_names IS NULL
               OR dimensions IS NULL OR metric_values IS NULL AS unreadable,
           number_fields, 'ga:' || unnest(text_fields || number_fields) AS field_name
    FROM json_records JOIN wanted USING (entity)
), answered AS (
    SELECT asked.*, text, report_type IS NULL AS missing,
           CASE WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(try_cast(text AS DOUBLE) AS FLOAT)::DOUBLE END AS number,
           list_contains(number_fields, field_name[4:]) AND isfinite(number) IS NOT TRUE AS bad
    FROM asked
    LEFT JOIN paired_fields
        USING (entity, client_id, day_of_data_capture, session_id, detail, field_name)
)
SELECT entity, client_id, day_of_data_capture, session_id, detail,
       CASE WHEN bool_or(unreadable) THEN 'bad_json'
            WHEN bool_or(missing) THEN 'missing_field'
            WHEN bool_or(bad) THEN 'bad_number' END AS reason,
       CASE WHEN NOT bool_or(unreadable)
            THEN coalesce(min(field_name) FILTER (missing), min(field_name) FILTER (bad))
       END AS field_at_fault,
       map_from_entries(list((field_name, text))) AS texts,
       map_from_entries(list((field_name, number))) AS numbers
FROM answered
GROUP BY ALL
