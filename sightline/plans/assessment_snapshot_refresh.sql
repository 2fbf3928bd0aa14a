SELECT * FROM flattened_assessments WHERE (SELECT complete FROM fetch_complete)
