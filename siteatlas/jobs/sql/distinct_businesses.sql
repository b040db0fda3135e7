-- Universe rows linked pair by pair, and every id with the lowest one it can reach.
WITH RECURSIVE site AS MATERIALIZED (
  SELECT universe_id AS id, source, black_owned,
         nullif(trim(regexp_replace(regexp_replace(upper(name), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')), '') AS name,
         nullif(trim(regexp_replace(regexp_replace(upper(split_part(street_address, ',', 1)), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g')), '') AS street,
         nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone
  FROM <<business_universe>>
),
link AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b FROM site a JOIN site b ON a.name = b.name AND a.street = b.street
  UNION SELECT a.id, b.id FROM site a JOIN site b ON a.name = b.name AND a.phone = b.phone
  UNION SELECT a.id, b.id FROM site a JOIN site b ON a.street = b.street AND a.phone = b.phone
),
reach(id, other) AS (
  SELECT DISTINCT id, id FROM site
  UNION SELECT r.id, l.b FROM reach r JOIN link l ON r.other = l.a
),
business AS (SELECT id, min(other) AS business_id FROM reach GROUP BY id)
SELECT business_id, count(*) AS n_rows, list_sort(list(DISTINCT source)) AS sources,
       CASE min(CASE black_owned WHEN 'confirmed' THEN 1 WHEN 'likely' THEN 2 ELSE 3 END)
            WHEN 1 THEN 'confirmed' WHEN 2 THEN 'likely' ELSE 'unverified' END AS black_owned
FROM site JOIN business USING (id) GROUP BY business_id
