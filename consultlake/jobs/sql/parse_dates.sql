-- uses: landed
SELECT raw, d AS date FROM dates
