-- uses: report_delivery_by_seller_exact
SELECT trunc(avg_delivery)::BIGINT AS avg_delivery, seller_id
FROM report_delivery_by_seller_exact
