-- uses: enriched
SELECT * FROM rollup
