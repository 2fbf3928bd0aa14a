SELECT * FROM status_by_scope
