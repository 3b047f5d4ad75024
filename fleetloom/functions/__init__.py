"""Column functions: ``Column -> Column`` expressions built from Spark built-ins."""

from fleetloom.functions.dates import iso_text, normalize_date, parse_cell_date, within_window
from fleetloom.functions.identity import canonical_plate, canonical_vin, vehicle_key
from fleetloom.functions.numbers import coerce_numeric, python_float_text, unit_price, whole_number_text
from fleetloom.functions.signatures import json_text, sha256_json, signature
from fleetloom.functions.text import clean_text, decode_escapes, normalize_label, strip_unicode_space

__all__ = [
    "canonical_plate",
    "canonical_vin",
    "coerce_numeric",
    "iso_text",
    "json_text",
    "normalize_date",
    "normalize_label",
    "parse_cell_date",
    "python_float_text",
    "sha256_json",
    "signature",
    "strip_unicode_space",
    "unit_price",
    "vehicle_key",
    "whole_number_text",
    "within_window",
]
