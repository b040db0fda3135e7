-- Complete rows of the industry code hierarchy, code and title trimmed.
SELECT regexp_replace(naics_us_code, '^\s+|\s+$', '', 'g') AS naics_code,
       regexp_replace(naics_us_title, '^\s+|\s+$', '', 'g') AS naics_title
FROM industry_codes
WHERE naics_us_code IS NOT NULL AND naics_us_title IS NOT NULL
