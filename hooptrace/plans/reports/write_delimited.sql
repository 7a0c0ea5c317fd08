-- uses: normalize_per_period
SELECT * FROM normalize_per_period
