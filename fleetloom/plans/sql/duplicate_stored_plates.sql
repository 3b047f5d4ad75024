-- Plates carried by more than one stored contract.
SELECT imm_norm, count(*)::BIGINT AS n_docs
FROM stored_contracts
WHERE imm_norm IS NOT NULL AND imm_norm <> ''
GROUP BY imm_norm
HAVING count(*) > 1
