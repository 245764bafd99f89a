"""Labelled patient measurements."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.lines import Parsed

# The eight measurement columns, in the order the classifiers use them.
PATIENT_FEATURES = [
    "pregnancy",
    "glucose",
    "arterial_pressure",
    "thickness_tc",
    "insulin",
    "body_mass_index",
    "heredity",
    "age",
]
PATIENT_LABEL = "diabet"
PATIENT_ID = "patient_id"


def has_all_features():
    """True when none of the eight measurements is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in PATIENT_FEATURES])


def split_complete_patients(patients: DataFrame) -> Parsed:
    """Rows with all eight measurements, and the rows set aside.

    Zeros are kept as values.  Repeated rows stay on both sides.
    """
    ok = has_all_features()
    return Parsed(patients.where(ok), patients.where(~ok))
