SELECT * FROM flattened_observations
