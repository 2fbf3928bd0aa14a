SELECT * FROM observations_with_status
