-- uses: enriched
SELECT * FROM iv_sum
