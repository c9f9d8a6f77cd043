SELECT * EXCLUDE (origin) FROM typed_rows WHERE origin = 'feed'
