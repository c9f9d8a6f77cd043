SELECT * FROM parsed_places
