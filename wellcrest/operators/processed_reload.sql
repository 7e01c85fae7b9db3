-- uses: enriched
SELECT *, CASE high_burnout_risk WHEN 1 THEN 'High operational risk' WHEN 0 THEN 'Lower operational risk' END
           AS burnout_segment
FROM enriched
