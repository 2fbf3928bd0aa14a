SELECT DISTINCT * FROM observation_responses
