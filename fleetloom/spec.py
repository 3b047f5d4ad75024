"""What each feed is: file-name pattern, header map, required fields, line and signed fields.

The header labels are the exact (partly misspelt) labels of the exports, in map order;
the file-name patterns and field orders are the ones the stored documents were built
with, so signatures stay comparable with the existing store.
"""

from __future__ import annotations

from dataclasses import dataclass

# MIME type of an .xlsx workbook.
XLSX_MIME = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"

# File-name patterns per feed: case-insensitive, searched anywhere, Java regex syntax.
FEED_PATTERNS = {
    "ds": r"(?i)\b(DS|Devis[ _-]?Service|Bon[ _-]?de[ _-]?(?:R[eé]paration))\b",
    "fleet": r"(?i)YFACFLEETDS",
    "cb": r"(?i)\b(YBONC|Bon[ _-]?de[ _-]?Commande|BC)\b",
    "cp": r"(?i)\bCP\b",
    "parc": r"(?i)\bPARC\b",
    "rl": r"(?i)\bRL\b|\bREMPLACEMENT\b",
    "sin": r"(?i)\bSIN\b",
}

FEEDS = ["ds", "fleet", "cb", "cp", "parc", "rl", "sin"]

# Sheet table of each feed.
FEED_TABLES = {
    "ds": "work_order_rows",
    "fleet": "fleet_order_rows",
    "cb": "purchase_order_rows",
    "cp": "contract_rows",
    "parc": "register_rows",
    "rl": "replacement_rows",
    "sin": "claim_rows",
}

# Header maps: (label as written in the export, canonical field), in map order.
HEADER_MAPS: dict[str, list[tuple[str, str]]] = {
    "ds": [
        ("Date DS", "date_ds"),
        ("Description", "description_ds"),
        ("Désignation Consomation", "designation_article_ds"),
        ("Founisseur", "fournisseur_ds"),
        ("Immatriculation", "imm"),
        ("KM", "km_ds"),
        ("N°DS", "nds_ds"),
        ("Prix Unitaire ds", "prix_unitaire_ds_ds"),
        ("Qté", "qte_ds"),
        ("ENTITE", "entite_ds"),
        ("Technicein", "technicien"),
        ("Code art", "code_art"),
    ],
    "fleet": [
        ("Date DS", "date_ds"),
        ("N°DS", "nds_ds"),
        ("Code art", "code_art"),
        ("Désignation article", "designation_article_ds"),
        ("Qté", "qte_ds"),
        ("Mt HT DS", "mt_ht_ds"),
        ("Immatriculation", "imm"),
        ("KM", "km_ds"),
        ("Description", "description_ds"),
    ],
    "cb": [
        ("Site", "site_cb"),
        ("N° BC", "num_bc"),
        ("Type BC", "type_bc_cb"),
        ("Immatriculation", "imm"),
        ("Date BC", "date_cb"),
        ("Code frs", "code_frs_cb"),
        ("Fournisseurs", "supplier_cb"),
        ("Cat. Article", "cat_article_cb"),
        ("Code article", "code_article_cb"),
        ("Description article", "description_article_cb"),
        ("Nature article", "nature_article_cb"),
        ("Sous-nature article", "sous_nature_article_cb"),
        ("PU", "unit_price_cb"),
        ("Qté", "qty_cb"),
        ("Prix brut pièce", "brut_price_cb"),
        ("Remise article", "remise_article_cb"),
        ("Montant HT", "amount_ht_cb"),
        ("Total HT", "total_ht_cb"),
        ("Entité", "entity_cb"),
        ("Marque", "marque_cb"),
        ("Signé", "signed_cb"),
        ("Commande Ferme", "firm_order_cb"),
        ("Réceptionné", "received_cb"),
        ("Cde origine", "origin_order_cb"),
        ("Soldé", "closed_cb"),
        ("Achteur", "buyer_cb"),
        ("Crée par", "created_by_cb"),
        ("DS", "ds_cb"),
        ("Type DS", "type_ds_cb"),
        ("Client DS", "client_ds_cb"),
        ("KM", "km_cb"),
        ("Ville", "city_cb"),
        ("N° facture", "invoice_no_cb"),
        ("Date récéption", "invoice_date_cb"),
        ("N° Facture fourn", "invoice_supplier_no_cb"),
        ("Total facture", "invoice_total_cb"),
        ("N° Avoir", "avoir_no_cb"),
        ("MT Devise", "amount_devise_cb"),
        ("Devise", "devise_cb"),
        ("MT MAD", "amount_mad_cb"),
    ],
    "cp": [
        ("IMM", "imm"),
        ("NUM chassis", "vin"),
        ("WW", "ww"),
        ("Client", "client"),
        ("Date début contrat", "date_debut_cp"),
        ("Libellé version long", "modele_long"),
        ("Date fin contrat", "date_fin_cp"),
    ],
    "parc": [
        ("Immatriculation", "imm"),
        ("N° de chassis", "vin"),
        ("WW", "ww"),
        ("Date MCE", "date_mec"),
        ("Locataire", "locataire_parc"),
        ("Etat véhicule", "etat_vehicule"),
        ("Modèle", "modele"),
        ("Client", "client"),
        ("Société", "societe"),
    ],
    "rl": [
        ("Reference", "reference_rl"),
        ("Date", "date_rl"),
        ("Immatriculation", "imm"),
        ("Date début", "date_debut_rl"),
        ("Date fin", "date_fin_rl"),
        ("Nbr jours", "nbr_jours_rl"),
        ("Motif", "motif_rl"),
    ],
    "sin": [
        ("Reference", "ref_sin"),
        ("Date sinistre", "date_sin"),
        ("Immatriculation", "imm"),
        ("Interlocuteur client", "interlocuteur_client"),
        ("Téléphone client", "tel_client"),
        ("Conducteur", "conducteur"),
        ("Téléphone conducteur", "tel_conducteur"),
        ("Documents de bases", "documents_de_bases"),
        ("Lieu accident", "lieu_accident"),
        ("Statut déclaration", "statut_declaration"),
        ("Date déclaration", "date_declaration"),
        ("Statut sinistre", "statut_sinistre"),
        ("Epave", "epave"),
    ],
}

# Spreadsheet row (from 1) of each feed's header, below a banner.
HEADER_ROWS = {"ds": 2, "fleet": 2, "cb": 2, "cp": 8, "parc": 8, "rl": 8, "sin": 8}
# Sheet of feeds that are not on the first one.
SHEET_NAMES = {"sin": "Mission Sinistre"}

# Fields a workbook must provide for the feed to load it.
REQUIRED_FIELDS = {
    "ds": ["date_ds", "nds_ds", "imm"],
    "fleet": ["date_ds", "nds_ds", "imm"],
    "cb": ["num_bc", "imm"],
    "cp": ["imm", "vin", "ww", "date_debut_cp", "date_fin_cp"],
    "parc": [],
    "rl": ["reference_rl", "imm"],
    "sin": ["imm"],
}

# Date cells of each sheet table.
DATE_COLUMNS = {
    "work_order_rows": ["date_ds"],
    "fleet_order_rows": ["date_ds"],
    "purchase_order_rows": ["date_cb", "invoice_date_cb"],
    "contract_rows": ["date_debut_cp", "date_fin_cp"],
    "register_rows": ["date_mec"],
    "replacement_rows": ["date_rl", "date_debut_rl", "date_fin_rl"],
    "claim_rows": ["date_sin", "date_declaration"],
}

# Numeric text columns, coerced to doubles.
NUMERIC_COLUMNS = {
    "fleet_order_rows": ["qte_ds", "mt_ht_ds"],
    "purchase_order_rows": [
        "unit_price_cb",
        "qty_cb",
        "brut_price_cb",
        "remise_article_cb",
        "amount_ht_cb",
        "total_ht_cb",
        "km_cb",
        "invoice_total_cb",
        "amount_devise_cb",
        "amount_mad_cb",
    ],
    "replacement_rows": ["nbr_jours_rl"],
}

# Work-order line: its 14 text fields in document order, and its sort keys.
WORK_ORDER_LINE_FIELDS = [
    "date_ds",
    "description_ds",
    "designation_article_ds",
    "fournisseur_ds",
    "imm",
    "km_ds",
    "nds_ds",
    "prix_unitaire_ds_ds",
    "qte_ds",
    "entite_ds",
    "technicien",
    "code_art",
    "imm_norm",
    "ww_norm",
]
WORK_ORDER_SORT_KEYS = [
    "code_art",
    "designation_article_ds",
    "qte_ds",
    "prix_unitaire_ds_ds",
    "description_ds",
    "entite_ds",
    "technicien",
]

# Purchase-order line: 12 fields in document order, and its sort keys.
PURCHASE_LINE_FIELDS = [
    "cat_article_cb",
    "code_article_cb",
    "description_article_cb",
    "nature_article_cb",
    "sous_nature_article_cb",
    "marque_cb",
    "unit_price_cb",
    "qty_cb",
    "brut_price_cb",
    "remise_article_cb",
    "amount_ht_cb",
    "total_ht_cb",
]
PURCHASE_SORT_KEYS = ["code_article_cb", "description_article_cb", "qty_cb", "unit_price_cb"]
PURCHASE_NUMERIC_LINE_FIELDS = [
    "unit_price_cb",
    "qty_cb",
    "brut_price_cb",
    "remise_article_cb",
    "amount_ht_cb",
    "total_ht_cb",
]
# Header (root) fields of a purchase order, taken as the first non-blank value.
PURCHASE_HEADER_FIELDS = [
    "site_cb",
    "type_bc_cb",
    "imm",
    "date_cb",
    "code_frs_cb",
    "supplier_cb",
    "entity_cb",
    "marque_cb",
    "signed_cb",
    "firm_order_cb",
    "received_cb",
    "origin_order_cb",
    "closed_cb",
    "buyer_cb",
    "created_by_cb",
    "ds_cb",
    "type_ds_cb",
    "client_ds_cb",
    "km_cb",
    "city_cb",
    "invoice_no_cb",
    "invoice_date_cb",
    "invoice_supplier_no_cb",
    "invoice_total_cb",
    "avoir_no_cb",
    "amount_devise_cb",
    "devise_cb",
    "amount_mad_cb",
    "imm_norm",
]
PURCHASE_NUMERIC_HEADER_FIELDS = ["km_cb", "invoice_total_cb", "amount_devise_cb", "amount_mad_cb"]
PURCHASE_DATE_FIELDS = ["date_cb", "invoice_date_cb"]

# Signed fields of the flat documents, in signing order.
CONTRACT_SIGNED_FIELDS = [
    "imm_norm",
    "vin_norm",
    "ww_norm",
    "imm",
    "vin",
    "ww",
    "client",
    "modele_long",
    "date_debut_cp",
    "date_fin_cp",
]
REGISTER_SIGNED_FIELDS = [
    "imm",
    "vin",
    "ww",
    "date_mec",
    "locataire_parc",
    "etat_vehicule",
    "modele",
    "client",
    "societe",
    "imm_norm",
    "vin_norm",
    "ww_norm",
    "_id",
    "vehicle_id",
]
REPLACEMENT_SIGNED_FIELDS = [
    "reference_rl",
    "date_rl",
    "imm",
    "date_debut_rl",
    "date_fin_rl",
    "nbr_jours_rl",
    "motif_rl",
    "imm_norm",
    "vehicle_id",
]
CLAIM_SIGNED_FIELDS = [
    "ref_sin",
    "date_sin",
    "imm",
    "interlocuteur_client",
    "tel_client",
    "conducteur",
    "tel_conducteur",
    "documents_de_bases",
    "lieu_accident",
    "statut_declaration",
    "date_declaration",
    "statut_sinistre",
    "epave",
    "imm_norm",
    "vehicle_id",
]


@dataclass(frozen=True)
class MergeMode:
    """How a feed merges changed documents into its store.

    ``reset_created``: an update also rewrites ``created_at``.
    ``patch``: a null batch value keeps the stored value.
    """

    reset_created: bool
    patch: bool


MERGE_MODES = {
    "ds": MergeMode(reset_created=False, patch=False),
    "fleet": MergeMode(reset_created=False, patch=False),
    "cb": MergeMode(reset_created=False, patch=False),
    "cp": MergeMode(reset_created=True, patch=True),
    "parc": MergeMode(reset_created=True, patch=False),
    "rl": MergeMode(reset_created=True, patch=True),
    "sin": MergeMode(reset_created=True, patch=True),
}

# Signature column of each feed's documents.
SIGNATURE_COLUMN = {"ds": "lines_sig", "fleet": "lines_sig", "cb": "doc_sig", "cp": "doc_sig", "parc": "doc_sig", "rl": "doc_sig", "sin": "doc_sig"}

# Columns a stored table is laid out by for lookups, first one drives the sort.
LOOKUP_KEYS = {
    "ds": ["imm_norm", "_id", "lines_sig", "vehicle_id"],
    "fleet": ["imm_norm", "_id", "lines_sig", "vehicle_id"],
    "cb": ["imm_norm", "_id", "doc_sig", "supplier_cb", "city_cb"],
    "cp": ["imm_norm", "_id", "vin_norm", "ww_norm", "doc_sig"],
    "parc": ["imm_norm", "_id", "vin_norm", "ww_norm", "doc_sig"],
    "rl": ["imm_norm", "_id", "vehicle_id", "doc_sig"],
    "sin": ["imm_norm", "_id", "vehicle_id", "doc_sig"],
}
