-- Stored work-order lines, one row per line with its 0-based position.
WITH exploded AS (
    SELECT _id, generate_subscripts(lines, 1) - 1 AS position, unnest(lines) AS line
    FROM stored_work_orders
)
SELECT _id, position::INTEGER AS position,
       line.date_ds AS date_ds, line.description_ds AS description_ds,
       line.designation_article_ds AS designation_article_ds, line.fournisseur_ds AS fournisseur_ds,
       line.imm AS imm, line.km_ds AS km_ds, line.nds_ds AS nds_ds,
       line.prix_unitaire_ds_ds AS prix_unitaire_ds_ds, line.qte_ds AS qte_ds, line.entite_ds AS entite_ds,
       line.technicien AS technicien, line.code_art AS code_art, line.imm_norm AS imm_norm, line.ww_norm AS ww_norm
FROM exploded
