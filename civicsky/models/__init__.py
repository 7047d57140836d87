"""Statistical models of complaint volume, resolution time, type and sentiment."""
