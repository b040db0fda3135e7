-- Community areas no tract is assigned to.
WITH community_rings AS (
  SELECT community, pi, ri, ring FROM (
    SELECT community, pi, unnest(poly) AS ring, generate_subscripts(poly, 1) AS ri FROM (
      SELECT community, unnest(geometry) AS poly, generate_subscripts(geometry, 1) AS pi FROM community_areas
    )
  ) WHERE len(ring) >= 3
),
community_edges0 AS (
  SELECT community, pi, ri, ring[i] AS a, ring[(i % len(ring)) + 1] AS b, ring[1] AS o
  FROM (SELECT community, pi, ri, ring, unnest(range(1, len(ring) + 1)) AS i FROM community_rings)
),
community_ringarea AS (
  SELECT community, pi, ri,
         sum((a.x - o.x) * (b.y - o.y) - (b.x - o.x) * (a.y - o.y)) / 2 AS area
  FROM community_edges0 GROUP BY community, pi, ri
),
community_edges AS (
  SELECT e.community, e.pi, e.a, e.b,
         CASE WHEN e.ri = 1 THEN sign(r.area) ELSE -sign(r.area) END AS orient
  FROM community_edges0 e JOIN community_ringarea r ON e.community = r.community AND e.pi = r.pi AND e.ri = r.ri
  WHERE a.x IS NOT NULL AND a.y IS NOT NULL AND b.x IS NOT NULL AND b.y IS NOT NULL
    AND NOT (a.x = b.x AND a.y = b.y)
),
community_area AS (
  SELECT community, sum(CASE WHEN ri = 1 THEN abs(area) ELSE -abs(area) END) AS area
  FROM community_ringarea GROUP BY community
),
community_bbox AS (
  SELECT community, min(least(a.x, b.x)) AS minx, max(greatest(a.x, b.x)) AS maxx,
         min(least(a.y, b.y)) AS miny, max(greatest(a.y, b.y)) AS maxy
  FROM community_edges GROUP BY community
),
geoid10_rings AS (
  SELECT geoid10, pi, ri, ring FROM (
    SELECT geoid10, pi, unnest(poly) AS ring, generate_subscripts(poly, 1) AS ri FROM (
      SELECT geoid10, unnest(geometry) AS poly, generate_subscripts(geometry, 1) AS pi FROM census_tracts
    )
  ) WHERE len(ring) >= 3
),
geoid10_edges0 AS (
  SELECT geoid10, pi, ri, ring[i] AS a, ring[(i % len(ring)) + 1] AS b, ring[1] AS o
  FROM (SELECT geoid10, pi, ri, ring, unnest(range(1, len(ring) + 1)) AS i FROM geoid10_rings)
),
geoid10_ringarea AS (
  SELECT geoid10, pi, ri,
         sum((a.x - o.x) * (b.y - o.y) - (b.x - o.x) * (a.y - o.y)) / 2 AS area
  FROM geoid10_edges0 GROUP BY geoid10, pi, ri
),
geoid10_edges AS (
  SELECT e.geoid10, e.pi, e.a, e.b,
         CASE WHEN e.ri = 1 THEN sign(r.area) ELSE -sign(r.area) END AS orient
  FROM geoid10_edges0 e JOIN geoid10_ringarea r ON e.geoid10 = r.geoid10 AND e.pi = r.pi AND e.ri = r.ri
  WHERE a.x IS NOT NULL AND a.y IS NOT NULL AND b.x IS NOT NULL AND b.y IS NOT NULL
    AND NOT (a.x = b.x AND a.y = b.y)
),
geoid10_area AS (
  SELECT geoid10, sum(CASE WHEN ri = 1 THEN abs(area) ELSE -abs(area) END) AS area
  FROM geoid10_ringarea GROUP BY geoid10
),
geoid10_bbox AS (
  SELECT geoid10, min(least(a.x, b.x)) AS minx, max(greatest(a.x, b.x)) AS maxx,
         min(least(a.y, b.y)) AS miny, max(greatest(a.y, b.y)) AS maxy
  FROM geoid10_edges GROUP BY geoid10
),
pairs AS (
  SELECT t.geoid10, a.community FROM geoid10_bbox t JOIN community_bbox a
    ON t.minx < a.maxx AND a.minx < t.maxx AND t.miny < a.maxy AND a.miny < t.maxy
),
te AS (
  SELECT geoid10, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, orient * sign(b.x - a.x) AS s
  FROM geoid10_edges WHERE a.x <> b.x
),
ae AS (
  SELECT community, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, orient * sign(b.x - a.x) AS s
  FROM community_edges WHERE a.x <> b.x
),
ep AS (
  SELECT p.geoid10, p.community, t.s * c.s AS ss,
         greatest(least(t.x1, t.x2), least(c.x1, c.x2)) AS xl,
         least(greatest(t.x1, t.x2), greatest(c.x1, c.x2)) AS xr,
         t.x1 AS tx1, t.y1 AS ty1, t.x2 AS tx2, t.y2 AS ty2, c.x1 AS cx1, c.y1 AS cy1, c.x2 AS cx2, c.y2 AS cy2
  FROM pairs p JOIN te t ON t.geoid10 = p.geoid10 JOIN ae c ON c.community = p.community
),
ed AS (
  SELECT geoid10, community, ss, xr - xl AS w,
         (ty1 + (xl - tx1) * (ty2 - ty1) / (tx2 - tx1)) - (cy1 + (xl - cx1) * (cy2 - cy1) / (cx2 - cx1)) AS d0,
         (ty1 + (xr - tx1) * (ty2 - ty1) / (tx2 - tx1)) - (cy1 + (xr - cx1) * (cy2 - cy1) / (cx2 - cx1)) AS d1
  FROM ep WHERE xr > xl
),
ov AS (
  SELECT geoid10, community,
         sum(-0.5 * ss * CASE WHEN d0 * d1 >= 0 THEN w * (abs(d0) + abs(d1)) / 2
                              ELSE w * (d0 * d0 + d1 * d1) / (2 * (abs(d0) + abs(d1))) END) AS overlap_area
  FROM ed GROUP BY geoid10, community
),
ovl AS (
  SELECT o.geoid10, o.community, o.overlap_area, o.overlap_area / ta.area AS tract_fraction,
         round(o.overlap_area / ta.area, 9) AS rounded
  FROM ov o JOIN geoid10_area ta ON o.geoid10 = ta.geoid10
  WHERE round(o.overlap_area / ta.area, 9) > 0
),
assignment AS (
  SELECT t.geoid10, b.community, coalesce(b.rounded, 0) AS overlap_fraction, t.geometry
  FROM census_tracts t LEFT JOIN (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY geoid10 ORDER BY rounded DESC, community) AS rk FROM ovl
    ) WHERE rk = 1
  ) b ON t.geoid10 = b.geoid10
)
SELECT community, area_number FROM community_areas
WHERE community NOT IN (SELECT community FROM assignment WHERE community IS NOT NULL)
