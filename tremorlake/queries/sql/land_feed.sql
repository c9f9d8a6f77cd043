SELECT * FROM kept_feed
