-- Stored contracts to delete: all but the latest-ending one per plate, ties to the smallest id.
WITH ranked AS (
    SELECT _id, imm_norm, date_fin_cp,
           row_number() OVER (PARTITION BY imm_norm ORDER BY date_fin_cp DESC NULLS LAST, _id) AS rn
    FROM stored_contracts
    WHERE imm_norm IS NOT NULL AND imm_norm <> ''
)
SELECT _id, imm_norm, date_fin_cp FROM ranked WHERE rn > 1
