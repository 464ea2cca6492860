SELECT * FROM first_response
