-- uses: enriched
SELECT * FROM mix
