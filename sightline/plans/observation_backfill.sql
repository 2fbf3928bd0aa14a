SELECT * FROM loaded_observations
