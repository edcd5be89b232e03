"""Access shared storage from Python tasks running on executors.

This module imports nothing from the package and is pickled by value for the executors.
"""

from urllib.parse import quote

from pyarrow import fs


def resolve_file_system(hadoop_uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and a path within it."""
    scheme, _, location = hadoop_uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")
