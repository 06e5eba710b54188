-- uses: state_posts
SELECT post_id, created_at, user_id, state_code, score FROM state_posts
