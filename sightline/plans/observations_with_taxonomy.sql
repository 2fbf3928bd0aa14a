SELECT * FROM observations_with_taxonomy
