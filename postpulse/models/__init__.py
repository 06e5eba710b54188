"""Models trained on posts, ratings and scored points."""
