-- uses: enriched
SELECT * FROM resp
