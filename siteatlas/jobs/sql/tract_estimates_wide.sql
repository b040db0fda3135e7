-- One row per geography of 2019 (five-year survey) with one column per profile variable.
SELECT geoid,
  max(CASE WHEN variable = 'B25001_001' THEN estimate END) AS total_housing_units,
  max(CASE WHEN variable = 'B02001_001' THEN estimate END) AS total_population,
  max(CASE WHEN variable = 'B02009_001' THEN estimate END) AS black_population,
  max(CASE WHEN variable = 'B19013_001' THEN estimate END) AS median_household_income,
  max(CASE WHEN variable = 'B19013B_001' THEN estimate END) AS black_median_household_income
FROM acs_estimates
WHERE year = 2019 AND survey = 'acs5'
  AND variable IN ('B25001_001', 'B02001_001', 'B02009_001', 'B19013_001', 'B19013B_001')
GROUP BY geoid
