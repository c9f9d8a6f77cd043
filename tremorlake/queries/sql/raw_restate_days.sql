SELECT * FROM restated_raw
