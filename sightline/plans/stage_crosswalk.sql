SELECT * FROM stage_crosswalk
