"""Files of formats that Spark has no writer for, in the shared folder that all executors reach."""

from __future__ import annotations

import re

from pyarrow import fs


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address and the folder's path in it."""
    if "://" not in folder and ":/" not in folder:
        return fs.LocalFileSystem(), folder
    # Hadoop writes local addresses with a single slash and names S3 after its client.
    address = re.sub(r"^s3[an]:", "s3:", re.sub(r"^(\w+):/(?!/)", r"\1:///", folder))
    return fs.FileSystem.from_uri(address)
