-- uses: directives
SELECT * FROM directives
