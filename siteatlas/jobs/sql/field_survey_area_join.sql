-- Located field-survey places with each area containing them.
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
pts AS (SELECT row_number() OVER () AS pid, row_id, lng, lat FROM field_survey WHERE lat IS NOT NULL AND lng IS NOT NULL),
cand AS (
  SELECT p.pid, e.community, e.pi,
         bool_or(((e.b.x - e.a.x) * (p.lat - e.a.y) - (e.b.y - e.a.y) * (p.lng - e.a.x)) = 0 AND p.lng BETWEEN least(e.a.x, e.b.x) AND greatest(e.a.x, e.b.x)
                 AND p.lat BETWEEN least(e.a.y, e.b.y) AND greatest(e.a.y, e.b.y)) AS on_edge,
         sum(CASE WHEN ((e.a.y > p.lat) <> (e.b.y > p.lat)) AND ((((e.b.x - e.a.x) * (p.lat - e.a.y) - (e.b.y - e.a.y) * (p.lng - e.a.x)) > 0) = (e.b.y > e.a.y))
                  THEN 1 ELSE 0 END) AS crossings
  FROM pts p
  JOIN community_bbox bb ON p.lng BETWEEN bb.minx AND bb.maxx AND p.lat BETWEEN bb.miny AND bb.maxy
  JOIN community_edges e ON e.community = bb.community
  GROUP BY p.pid, e.community, e.pi
),
hits AS (
  SELECT pid, community FROM cand GROUP BY pid, community
  HAVING bool_or(on_edge) OR bool_or(crossings % 2 = 1)
)
SELECT p.row_id, h.community FROM pts p LEFT JOIN hits h ON p.pid = h.pid
