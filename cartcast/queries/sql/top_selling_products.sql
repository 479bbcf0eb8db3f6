WITH weeks AS (
    SELECT date_trunc('week', day_of_data_capture)::DATE AS week_start, product_name,
           sum(item_quantity) AS units, sum(item_revenue) AS revenue,
           sum(product_detail_views) AS views, sum(product_adds_to_cart) AS adds
    FROM parse_product_features
    GROUP BY ALL
)
SELECT week_start,
       row_number() OVER (
           PARTITION BY week_start ORDER BY units DESC, views DESC, product_name
       )::INT AS sales_rank,
       product_name, units, revenue, views, adds,
       coalesce(100 * adds / nullif(views, 0), 0) AS cart_to_detail_rate
FROM weeks
WHERE units > 0
QUALIFY sales_rank <= 20
