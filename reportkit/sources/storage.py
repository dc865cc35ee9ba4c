"""Small metadata files on any filesystem Spark can reach (local, HDFS, object stores).

Used for progress logs: a few bytes per completed step, written and listed on
the driver without starting a Spark job.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Mapping

import pyarrow.fs as pafs
from pyspark import cloudpickle

# fs_and_path also runs inside executor tasks (file byte reads); ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fs_and_path(uri: str) -> tuple[pafs.FileSystem, str]:
    """The filesystem and path of a Spark-style location (``file:``, ``hdfs://``, ``s3a://`` ...)."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    if uri.startswith("s3a://"):
        uri = "s3://" + uri[len("s3a://"):]
    return pafs.FileSystem.from_uri(uri)


def write_entry(folder: str, name: str, entry: Mapping) -> None:
    """Write one JSON entry as ``folder/name``: to a temporary name first, then renamed."""
    fs, path = fs_and_path(folder)
    fs.create_dir(path, recursive=True)
    tmp = f"{path}/.{name}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as out:
        out.write(json.dumps(dict(entry)).encode())
    fs.move(tmp, f"{path}/{name}")


def read_entries(folder: str, suffix: str = ".json") -> list[dict]:
    """All JSON entries in ``folder`` (none if it does not exist), in name order."""
    fs, path = fs_and_path(folder)
    if fs.get_file_info(path).type != pafs.FileType.Directory:
        return []
    infos = sorted((i for i in fs.get_file_info(pafs.FileSelector(path)) if i.base_name.endswith(suffix)
                    and i.type == pafs.FileType.File), key=lambda i: i.base_name)
    out = []
    for i in infos:
        with fs.open_input_stream(i.path) as fh:
            out.append(json.loads(fh.read().decode()))
    return out


def partition_values(folder: str, column: str) -> list[str]:
    """Values of a partition column from the ``column=value`` folders of a table, in order."""
    fs, path = fs_and_path(folder)
    if fs.get_file_info(path).type != pafs.FileType.Directory:
        return []
    prefix = f"{column}="
    return sorted(i.base_name[len(prefix):] for i in fs.get_file_info(pafs.FileSelector(path))
                  if i.type == pafs.FileType.Directory and i.base_name.startswith(prefix))


def canonical(path: str) -> str:
    """One spelling per file: local ``file:`` URIs become plain paths."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    return path


def data_files(folder: str) -> list[str]:
    """The Parquet data files directly in ``folder`` (no markers or checksums), in name order."""
    fs, path = fs_and_path(folder)
    if fs.get_file_info(path).type != pafs.FileType.Directory:
        return []
    prefix = "" if "://" not in folder or folder.startswith("file:") else folder[: folder.index("://") + 3]
    return sorted(f"{prefix}{i.path}" if prefix and not i.path.startswith(prefix) else i.path
                  for i in fs.get_file_info(pafs.FileSelector(path))
                  if i.type == pafs.FileType.File and i.base_name.endswith(".parquet")
                  and not i.base_name.startswith((".", "_")))
