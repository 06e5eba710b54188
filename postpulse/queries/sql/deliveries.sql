-- Posts with flat columns and times in UTC.
SELECT post_id, user_id, text, lang, original_post_id, original_user_id,
       make_timestamp(epoch_us(created_at)) AS created_at,
       make_timestamp(epoch_us(received_at)) AS received_at,
       geo.latitude AS lat, geo.longitude AS lon,
       retweeted_status IS NOT NULL AS is_retweet,
       retweeted_status.retweet_count AS retweet_count,
       row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1 AS is_first,
       text IS NOT NULL AND lang = 'en' AND geo.latitude BETWEEN 25.5 AND 49
           AND geo.longitude BETWEEN -125 AND -67 AS is_mappable
FROM posts
