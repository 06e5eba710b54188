-- uses: text_tokens
SELECT post_id, tokens, len(tokens)::INTEGER AS n_tokens FROM posts JOIN text_tokens USING (text)
