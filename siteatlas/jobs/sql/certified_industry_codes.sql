-- 6- and 4-character industry codes from the free-text code columns.
WITH c AS (
  SELECT row_id,
         coalesce(substr(regexp_replace(commodity_codes, '[^0-9-]', '', 'g'), 1, 6),
                  substr(regexp_replace(capability, '[^0-9-]', '', 'g'), 1, 6)) AS naics6
  FROM certified_firms
)
SELECT row_id, naics6, substr(replace(naics6, '-', ''), 1, 4) AS naics4 FROM c
