-- Profile estimates of the 2019 five-year survey for state 17, county 031.
SELECT geoid, name, variable, estimate, moe FROM acs_estimates
WHERE year = 2019 AND survey = 'acs5' AND starts_with(geoid, '17031')
  AND variable IN ('B25001_001', 'B02001_001', 'B02009_001', 'B19013_001', 'B19013B_001')
