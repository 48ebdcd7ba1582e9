"""Sync large tables from source to target and validate that they match."""

import logging

from keepstep.errors import (
    BadRows,
    ColumnMismatch,
    ConcurrentWrite,
    SyncError,
    TableNotFound,
    Unreachable,
)
from keepstep.jobs.control import Control
from keepstep.jobs.copy import (
    CopyResult,
    Mode,
    copy_batched,
    copy_full,
    copy_incremental,
    copy_table,
    repair_table,
)
from keepstep.operators.changes import Mark
from keepstep.session import build_session
from keepstep.spec import ForeignKey, TableSpec

logging.getLogger(__name__).addHandler(logging.NullHandler())

__all__ = [
    "BadRows",
    "ColumnMismatch",
    "ConcurrentWrite",
    "Control",
    "CopyResult",
    "ForeignKey",
    "Mark",
    "Mode",
    "SyncError",
    "TableNotFound",
    "TableSpec",
    "Unreachable",
    "build_session",
    "copy_batched",
    "copy_full",
    "copy_incremental",
    "copy_table",
    "repair_table",
]
