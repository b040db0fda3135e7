-- Distinct ethnicity values with counts and whether the Black-owned filter keeps them.
SELECT ethnicity, count(*) AS n,
       coalesce(ethnicity IN ('African-American (Black)', 'African American'), false) AS selected
FROM certified_firms GROUP BY ethnicity
