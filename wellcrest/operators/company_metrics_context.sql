-- uses: enriched
SELECT m.*, x.* EXCLUDE (company_id)
FROM metrics m LEFT JOIN ctx x ON x.company_id = m.company_id
ORDER BY m.high_burnout_risk_rate DESC, m.company_id
