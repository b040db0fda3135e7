-- License rows numbered 1..N by id (rows sharing an id are identical).
SELECT row_number() OVER (ORDER BY id) AS seq_id, id, license_id, account_number FROM business_licenses
