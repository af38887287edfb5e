"""Reaching a shared folder from inside a task, where Hadoop's file system API is out of reach."""

import re

from pyarrow.fs import FileSystem, SubTreeFileSystem


def open_folder(uri: str) -> FileSystem:
    """A file system whose root is the folder at ``uri``, as ``SharedPath.uri`` spells it."""
    file_system, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return SubTreeFileSystem(path, file_system)
