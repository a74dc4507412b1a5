-- uses: readable_rows
SELECT record_id, export_id, cell['review_id'] AS review_id, cell['order_id'] AS order_id,
       cell['review_score']::BIGINT AS review_score,
       cell['review_comment_title'] AS review_comment_title,
       cell['review_comment_message'] AS review_comment_message,
       cell['review_creation_date']::TIMESTAMP AS review_creation_date,
       cell['review_answer_timestamp']::TIMESTAMP AS review_answer_timestamp
FROM readable_rows
WHERE dataset = 'order_reviews'
QUALIFY row_number() OVER (PARTITION BY export_id, review_id ORDER BY record_id) = 1
