WITH RECURSIVE links AS (
    SELECT DISTINCT plot_code, treatment_number FROM plot_map
    WHERE plot_code IS NOT NULL AND treatment_number IS NOT NULL
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.plot_code, b.treatment_number
    FROM reachable r JOIN links a USING (treatment_number) JOIN links b ON a.plot_code = b.plot_code
)
SELECT plot_code, min(treatment_number) AS group_id, count(*) OVER (PARTITION BY min(treatment_number)) AS n_codes,
       count(*) AS n_treatments
FROM reachable GROUP BY plot_code
