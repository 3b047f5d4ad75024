-- Plates holding at least one percent of all work-order rows (exact shares).
WITH plates AS (
    SELECT nullif(lower(regexp_replace(imm, '[^0-9A-Za-z]', '', 'g')), '') AS imm_norm FROM work_order_rows
),
total AS (SELECT count(*) AS n FROM plates)
SELECT imm_norm, count(*) / max(total.n) AS approx_share
FROM plates, total
WHERE imm_norm IS NOT NULL
GROUP BY imm_norm
HAVING count(*) / max(total.n) >= 0.01
