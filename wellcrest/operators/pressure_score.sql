-- uses: enriched
SELECT company_id,
       CASE WHEN raw IS NULL THEN NULL ELSE least(greatest(raw, 0.0), 1.6) END AS pressure
FROM (
    SELECT company_id,
           2.2 * high_burnout_risk_rate + overtime_avg / 18.0
           + coalesce(greatest(0.0, 5.0 - manager_support_avg), 0.0) / 6.0
           + coalesce(greatest(0.0, 7.0 - sleep_hours_avg), 0.0) / 5.0 AS raw
    FROM metrics
)
