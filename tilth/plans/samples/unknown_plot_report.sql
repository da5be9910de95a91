-- uses: plot_codes
WITH unknown_codes AS (
    SELECT s.plot_code,
           CASE WHEN s.plot_code IS NULL THEN 'no_code' WHEN c.plot_code IS NULL THEN 'not_listed'
                ELSE 'null_target' END AS reason,
           count(*) AS n_samples, min(sampled_on) AS first_date, max(sampled_on) AS last_date
    FROM field_samples s LEFT JOIN plot_codes c ON s.plot_code = c.plot_code
    WHERE treatment_number IS NULL GROUP BY ALL
)
SELECT *, (
    SELECT if(count(DISTINCT treatment_number) = 1, min(treatment_number), NULL) FROM plot_codes c
    WHERE translate(trim(c.plot_code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(trim(u.plot_code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
) AS suggested_treatment
FROM unknown_codes u
