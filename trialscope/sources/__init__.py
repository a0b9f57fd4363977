"""Readers that turn raw export tables and files into typed DataFrames."""

from trialscope.sources.companies import load_companies, parent_names
from trialscope.sources.legacy import LEGACY_FIELDS, load_legacy
from trialscope.sources.registry import TRIAL_FIELDS, load_trials, record_lines
from trialscope.sources.tables import read_table

__all__ = [
    "LEGACY_FIELDS",
    "TRIAL_FIELDS",
    "load_companies",
    "load_legacy",
    "load_trials",
    "parent_names",
    "read_table",
    "record_lines",
]
