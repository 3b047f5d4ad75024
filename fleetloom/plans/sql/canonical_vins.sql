-- Canonical chassis number of every distinct raw VIN text.
WITH raws AS (SELECT vin AS raw FROM contract_rows UNION SELECT vin FROM register_rows)
SELECT raw, nullif(upper(regexp_replace(raw, '[^0-9A-Za-z]', '', 'g')), '') AS vin_norm
FROM raws
WHERE raw IS NOT NULL
