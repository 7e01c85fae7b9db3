SELECT * FROM survey_responses
