SELECT * FROM stage_observations
