SELECT * FROM stage_taxonomy
