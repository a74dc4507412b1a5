-- uses: clean_order_reviews, timed_orders
SELECT (delivered::DATE - estimated::DATE)::INT AS days_late, count(*) AS review_count,
       avg(review_score) AS avg_score, avg((review_score <= 2)::INT) AS low_share,
       avg((review_comment_message <> '')::INT) AS comment_share
FROM clean_order_reviews JOIN timed_orders USING (order_id)
WHERE review_score BETWEEN 1 AND 5 AND days_late IS NOT NULL
GROUP BY ALL
