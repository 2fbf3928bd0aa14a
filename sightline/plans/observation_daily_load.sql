SELECT * FROM loaded_observations
WHERE request_date = (SELECT max(request_date) FROM observation_responses)
