-- Margins of error of the tracts' counts, carried to the share of each area.
WITH margin AS (
  SELECT t.community,
         coalesce(sum(e.moe * e.moe) FILTER (WHERE e.variable = 'B02001_001'), 0) AS mp2,
         coalesce(sum(e.moe * e.moe) FILTER (WHERE e.variable = 'B02009_001'), 0) AS mb2
  FROM <<tract_area_assignment>> t JOIN acs_estimates e ON e.geoid = lpad(t.geoid10, 11, '0')
  WHERE e.year = 2019 AND e.survey = 'acs5' AND e.geoid LIKE '17031%'
  GROUP BY t.community
),
share AS (
  SELECT p.community, p.black_population_share AS p, p.total_population AS total,
         coalesce(mb2, 0) AS mb2, coalesce(p.black_population_share ^ 2 * mp2, 0) AS mp2
  FROM <<community_profile>> p LEFT JOIN margin USING (community) WHERE p.black_population_share IS NOT NULL
),
wide AS (SELECT *, sqrt(CASE WHEN mb2 >= mp2 THEN mb2 - mp2 ELSE mb2 + mp2 END) / total AS moe FROM share)
SELECT community, p AS black_population_share, moe AS share_moe, p >= 0.5 AS selected, abs(p - 0.5) > moe AS certain FROM wide
