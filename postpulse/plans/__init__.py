"""DataFrame patterns that keep a job distributed when its input is large or skewed."""
