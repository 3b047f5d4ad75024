-- Stored work orders whose signature differs from the SHA-256 of their own lines.
WITH audited AS (
    SELECT _id, lines_sig, CASE WHEN lines IS NOT NULL THEN sha256(to_json(lines)) END AS computed_sig
    FROM stored_work_orders
)
SELECT _id, lines_sig, computed_sig
FROM audited
WHERE lines_sig IS NULL OR lines_sig IS DISTINCT FROM computed_sig
