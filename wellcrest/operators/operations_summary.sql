-- uses: enriched
SELECT * FROM ops_sum
