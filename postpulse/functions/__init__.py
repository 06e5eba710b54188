"""Column expressions for text, time, numbers, JSON values and planar geometry."""
