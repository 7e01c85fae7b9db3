-- uses: enriched
SELECT * FROM ctx
