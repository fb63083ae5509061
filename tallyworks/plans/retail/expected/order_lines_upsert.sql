SELECT *, NULL::BIGINT AS feed_id FROM order_lines ANTI JOIN order_feed USING (row_id)
UNION ALL BY NAME
(
    SELECT * EXCLUDE (changed_at) FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, feed_id DESC) = 1
)
