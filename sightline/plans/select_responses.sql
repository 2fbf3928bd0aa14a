SELECT * FROM selected_responses
