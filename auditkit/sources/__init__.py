"""Readers for the staged lines, the upload registry and the updates feed."""

from auditkit.sources.tables import (
    AFFILIATE_UPDATES_SCHEMA, LOAD_FIELDS_SCHEMA, LOADS_SCHEMA,
    read_affiliate_updates, read_base_age_groups, read_load_fields, read_loads, read_payment_fields,
    stream_load_fields, table_path,
)

__all__ = [
    "AFFILIATE_UPDATES_SCHEMA", "LOAD_FIELDS_SCHEMA", "LOADS_SCHEMA",
    "read_affiliate_updates", "read_base_age_groups", "read_load_fields", "read_loads",
    "read_payment_fields", "stream_load_fields", "table_path",
]
