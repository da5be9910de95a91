-- uses: daily_values
SELECT * FROM daily_values
