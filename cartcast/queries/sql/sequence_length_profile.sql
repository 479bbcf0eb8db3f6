WITH histories AS (
    SELECT len(sessions_hits_count) AS length, list_sum(sessions_hits_count) AS hits,
           list_max(sessions_hits_count) AS longest
    FROM build_inference_data
)
SELECT pow(2, floor(log2(length)))::INT AS size_class,
       count(*) AS clients,
       sum(length)::BIGINT AS sessions,
       sum(hits)::BIGINT AS real_hits,
       sum(length * longest)::BIGINT AS padded_hits,
       max(longest) AS longest_session,
       (padded_hits - real_hits) / padded_hits AS padding_share
FROM histories
GROUP BY size_class
