-- uses: enriched
SELECT * FROM profile
