"""Health reports on the feed, the topic and the bronze layer."""
