SELECT plot_code, treatment_number FROM plot_map WHERE plot_code IS NOT NULL
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY plot_code)
