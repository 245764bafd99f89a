"""Readers and parsers: raw files and line tables become typed tables.

Every parser returns a :class:`~tessera.sources.lines.Parsed` pair: the
typed rows and a quarantine of rejected input rows with their text, so
that valid plus rejected always reconciles with the input count.
"""

from tessera.sources.lines import Parsed, read_lines, read_table
from tessera.sources.parsers import (
    parse_labeled_points,
    parse_catalog_lines,
    parse_number_lines,
    parse_rating_lines,
    parse_record_lines,
)
from tessera.sources.retail import RETAIL_SCHEMA, read_retail, with_invoice_time
from tessera.sources.posts import POST_SCHEMA, flatten_posts, read_posts_json
from tessera.sources.patients import PATIENT_FEATURES, split_complete_patients
from tessera.sources.tables import read_csv, read_json

__all__ = [
    "Parsed",
    "read_lines",
    "read_table",
    "parse_catalog_lines",
    "parse_labeled_points",
    "read_csv",
    "read_json",
    "parse_number_lines",
    "parse_rating_lines",
    "parse_record_lines",
    "RETAIL_SCHEMA",
    "read_retail",
    "with_invoice_time",
    "POST_SCHEMA",
    "flatten_posts",
    "read_posts_json",
    "PATIENT_FEATURES",
    "split_complete_patients",
]
