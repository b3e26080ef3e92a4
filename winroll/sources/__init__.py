"""Sources and sinks: schemas, document reads, JSON exports, tables and the run log."""

from winroll.sources.documents import (
    document_scan,
    field_presence,
    load_json_export,
    parse_export_lines,
    read_documents,
    read_export_files,
)
from winroll.sources.runlog import (
    commit_checkpoint,
    latest_checkpoint,
    latest_end_micros,
    read_run_log,
    run_log_view,
)
from winroll.sources.schema import (
    CHECKPOINT_SCHEMA,
    DIMENSIONS,
    ENTRY_KEYS,
    FACETS,
    STORED_SCHEMA,
    STORED_TO_LOGICAL,
    TRANSACTION_SCHEMA,
    conform,
    field_mapping,
)
from winroll.sources.tables import new_work_dir, purge_expired, shared_dir, write_partitions

__all__ = [
    "CHECKPOINT_SCHEMA",
    "DIMENSIONS",
    "ENTRY_KEYS",
    "FACETS",
    "STORED_SCHEMA",
    "STORED_TO_LOGICAL",
    "TRANSACTION_SCHEMA",
    "commit_checkpoint",
    "conform",
    "document_scan",
    "field_mapping",
    "field_presence",
    "latest_checkpoint",
    "latest_end_micros",
    "load_json_export",
    "new_work_dir",
    "parse_export_lines",
    "purge_expired",
    "read_documents",
    "read_export_files",
    "read_run_log",
    "run_log_view",
    "shared_dir",
    "write_partitions",
]
