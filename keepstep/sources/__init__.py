"""Sources and targets for copy jobs: files, Parquet folders, catalog tables and databases."""

from keepstep.sources.base import Edits, Source, Target, read_table
from keepstep.sources.catalog import CatalogTable, MergeableTable
from keepstep.sources.database import (
    Database,
    UnreachableDatabase,
    catalog_database,
    folder_database,
)
from keepstep.sources.files import FileSource, FrameSource, TextExport, write_export
from keepstep.sources.folder import FolderTable
from keepstep.sources.quarantine import Quarantine

__all__ = [
    "CatalogTable",
    "Database",
    "Edits",
    "FileSource",
    "FolderTable",
    "FrameSource",
    "MergeableTable",
    "Quarantine",
    "Source",
    "Target",
    "TextExport",
    "UnreachableDatabase",
    "catalog_database",
    "folder_database",
    "read_table",
    "write_export",
]
