-- uses: definitions
SELECT * FROM definitions
