"""I/O for the feed, the landing zone, stored tables and databases."""
