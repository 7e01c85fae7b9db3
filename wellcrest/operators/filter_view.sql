-- uses: enriched
SELECT * FROM enriched WHERE company_size IN ('MNC', 'Large') AND work_mode IN ('Remote')
