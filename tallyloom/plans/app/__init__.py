"""App-wide pipelines covering the feed and the messenger, from raw log to daily tables."""
