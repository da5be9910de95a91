-- uses: sample_summaries
SELECT * FROM sample_summaries
