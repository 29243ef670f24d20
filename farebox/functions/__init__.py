"""Column expressions shared by the operators; all run inside the JVM."""

from farebox.functions.columns import (
    boundary_diff,
    calendar_parts,
    fill_default,
    safe_cast,
    elapsed_diff,
    file_month,
    fingerprint_text,
    hash_key,
    money,
    parse_timestamp_text,
    row_fingerprint,
    service_from_filename,
    surrogate_key,
    timestamp_text,
    vendor_name,
    whole_number,
)

__all__ = [
    "boundary_diff",
    "calendar_parts",
    "fill_default",
    "safe_cast",
    "elapsed_diff",
    "file_month",
    "fingerprint_text",
    "hash_key",
    "money",
    "parse_timestamp_text",
    "row_fingerprint",
    "service_from_filename",
    "surrogate_key",
    "timestamp_text",
    "vendor_name",
    "whole_number",
]
