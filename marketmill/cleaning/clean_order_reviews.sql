SELECT * EXCLUDE (line_no)
         REPLACE (coalesce(review_comment_title, '') AS review_comment_title,
                  coalesce(review_comment_message, '') AS review_comment_message),
       review_id IS NOT NULL AND order_id IS NOT NULL AND review_creation_date IS NOT NULL
           AND coalesce(review_score BETWEEN 1 AND 5, true) AS row_valid
FROM shop_order_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no) = 1
