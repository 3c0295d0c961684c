"""Structured Streaming jobs over landed feeds: dedup with carried id floors, gap
repair, day rollover, live bars, feed health and the tick recorder."""
