-- The majority-Black areas of every survey, and the sites in them.
WITH area AS (
  SELECT e.year, e.survey, substr(e.geoid, 1, 2) AS state, substr(e.geoid, 3, 3) AS county, t.community
  FROM <<tract_area_assignment>> t JOIN acs_estimates e ON e.geoid = lpad(t.geoid10, 11, '0')
  WHERE t.community IS NOT NULL
  GROUP BY ALL
  HAVING sum(e.estimate) FILTER (WHERE e.variable = 'B02001_001') > 0
     AND coalesce(sum(e.estimate) FILTER (WHERE e.variable = 'B02009_001'), 0)
         / sum(e.estimate) FILTER (WHERE e.variable = 'B02001_001') >= 0.5
)
SELECT a.year, a.survey, a.state, a.county, s.source, count(*) AS n
FROM <<site_area_tagging>> s JOIN area a USING (community) GROUP BY ALL
