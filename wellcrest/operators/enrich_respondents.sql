-- uses: enriched
SELECT * FROM enriched44
