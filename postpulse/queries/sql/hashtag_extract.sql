-- uses: tag_uses
SELECT post_id, created_at, tag_no, tag FROM tag_uses
