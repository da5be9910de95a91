-- uses: plot_codes
SELECT * FROM plot_codes
