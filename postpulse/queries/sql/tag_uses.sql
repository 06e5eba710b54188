-- One row per hashtag occurrence.
-- uses: tagged_posts
SELECT * EXCLUDE (tags, text), unnest(tags) AS tag, generate_subscripts(tags, 1)::INTEGER AS tag_no
FROM tagged_posts
