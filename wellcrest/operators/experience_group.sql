-- uses: enriched
SELECT respondent_id, experience_years, experience_group FROM flagged
