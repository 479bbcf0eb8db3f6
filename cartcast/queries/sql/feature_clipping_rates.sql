WITH slots AS (
    SELECT level, unnest(range(1, len(lows) + 1))::INT AS slot FROM input_bounds
)
SELECT level, slot,
       count(measures) AS value_count,
       count(*) FILTER (measures[slot] < lows[slot]) AS below,
       count(*) FILTER (measures[slot] > highs[slot]) AS above,
       (below + above) / nullif(value_count, 0) AS clipped_share
FROM slots LEFT JOIN scaled_inputs USING (level)
GROUP BY level, slot
