SELECT * EXCLUDE (stray, valid) FROM typed_feed
