SELECT * FROM flattened_assessments
