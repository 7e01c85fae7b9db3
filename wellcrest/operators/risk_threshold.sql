SELECT quantile_cont(burnout_score, 0.75) AS burnout_risk_threshold_p75 FROM survey_responses
