SELECT * FROM stage_assessments
