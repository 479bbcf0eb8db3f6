WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS row_id, table_name,
           unnest(['json_meta', 'json_data']) AS column_name, unnest([json_meta, json_data]) AS text
    FROM json_records
), nodes AS (
    SELECT row_id, table_name, column_name, '$' AS path, text::JSON AS node
    FROM texts
    WHERE json_valid(text)
    UNION ALL
    SELECT row_id, table_name, column_name,
           path || coalesce('.' || unnest(json_keys(node)), '[]'),
           unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes
), kinds AS (
    SELECT row_id, table_name, column_name, path,
           CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(node) = 'VARCHAR' THEN 'string'
                ELSE coalesce(lower(json_type(node)), 'null') END AS kind
    FROM nodes
    UNION ALL
    SELECT row_id, table_name, column_name, '$', if(text IS NULL, 'missing', 'invalid')
    FROM texts
    WHERE json_valid(text) IS NOT TRUE
)
SELECT table_name, column_name, path, kind, count(DISTINCT row_id) AS records
FROM kinds
GROUP BY ALL
