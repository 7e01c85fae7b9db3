-- uses: enriched
SELECT respondent_id, burnout_score, high_burnout_risk FROM flagged
