"""File paths of rows read from folders."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def relative_file_path(root: str) -> Column:
    """Path of the row's source file relative to the folder ``root`` (from the
    file-source metadata column, so it works for batch and streaming reads)."""
    tail = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root).rstrip("/")
    tail = "/" + tail.lstrip("/") + "/"
    # Spark reports paths as URIs; a plus sign stands for itself in them. This runs for
    # every row, so only paths with escaped characters are decoded.
    uri = F.col("_metadata.file_path")
    path = F.when(F.contains(uri, F.lit("%")), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))).otherwise(uri)
    start = F.instr(path, tail)
    return F.when(start > 0, F.substr(path, start + F.lit(len(tail)))).otherwise("")
