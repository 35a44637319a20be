"""Opening shared storage from a task."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """PyArrow's file system and path for a location as Hadoop spells it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
