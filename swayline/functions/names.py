"""Folder names derived from key values in the data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9-][A-Za-z0-9_-]{0,99}\z"


def to_safe_folder_name(key: Column) -> Column:
    """Map each key to a unique, path-safe folder name.

    Safe keys are used as is. Any other key (empty, very long, treated as hidden by Spark, or
    containing slashes, dots, spaces or non-ASCII letters) becomes a sanitized prefix plus its
    SHA-256 digest, which prevents path traversal.
    """
    prefix = F.substring(F.regexp_replace(key, "[^A-Za-z0-9]", "_"), 1, 32)
    hashed_name = F.concat(F.lit("key."), prefix, F.lit("."), F.sha2(key, 256))
    return F.when(key.rlike(_SAFE_NAME_PATTERN), key).otherwise(hashed_name)


def parent_folder_name(file_path: Column) -> Column:
    """Extract the parent folder's name from a file path."""
    return F.substring_index(F.substring_index(file_path, "/", -2), "/", 1)
