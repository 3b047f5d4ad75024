-- Rows in, rows kept (one per distinct plate, all plateless rows as one) and rows dropped.
WITH plates AS (
    SELECT 'cp' AS feed, nullif(lower(regexp_replace(imm, '[^0-9A-Za-z]', '', 'g')), '') AS p FROM contract_rows
    UNION ALL
    SELECT 'sin', nullif(lower(regexp_replace(imm, '[^0-9A-Za-z]', '', 'g')), '') FROM claim_rows
),
counted AS (
    SELECT feed, count(*) AS total_rows,
           count(DISTINCT p) + CASE WHEN count(*) FILTER (WHERE p IS NULL) > 0 THEN 1 ELSE 0 END AS kept
    FROM plates GROUP BY feed
)
SELECT feed, total_rows::BIGINT AS total_rows, kept::BIGINT AS kept, (total_rows - kept)::BIGINT AS dropped FROM counted
