-- Canonical plate of every distinct raw plate or temporary-plate text.
WITH raws AS (
    SELECT imm AS raw FROM work_order_rows
    UNION SELECT imm FROM fleet_order_rows
    UNION SELECT imm FROM purchase_order_rows
    UNION SELECT imm FROM contract_rows
    UNION SELECT ww FROM contract_rows
    UNION SELECT imm FROM register_rows
    UNION SELECT ww FROM register_rows
    UNION SELECT imm FROM replacement_rows
    UNION SELECT imm FROM claim_rows
)
SELECT raw, nullif(lower(regexp_replace(raw, '[^0-9A-Za-z]', '', 'g')), '') AS plate
FROM raws
WHERE raw IS NOT NULL
