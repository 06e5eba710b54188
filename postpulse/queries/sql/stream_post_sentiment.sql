-- uses: post_sentiment
SELECT score, lat, lon FROM post_sentiment
