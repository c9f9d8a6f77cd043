SELECT * EXCLUDE (scenario) FROM replayed_fetches WHERE scenario = 'all fetches onto raw'
