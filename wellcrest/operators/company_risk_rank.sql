-- uses: enriched
SELECT company_id, high_burnout_risk_rate,
       CAST(row_number() OVER (ORDER BY high_burnout_risk_rate DESC, company_id) - 1 AS BIGINT) AS risk_rank
FROM metrics
