"""A sink that writes one plain file per row from the executors."""

import hashlib
import sys
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_WRITE_RESULT_SCHEMA = pa.schema(
    [("path", pa.string()), ("size_bytes", pa.int64()), ("sha256", pa.string())]
)


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Lazily write each row's binary ``content`` to its unique ``path`` under ``folder``.

    Spark's built-in sinks would need a directory per row, and would commit and list them all centrally.
    Each file write is atomic and idempotent: a retried task writes the same bytes to the same path.

    Returns:
        One row per ``path``, with ``size_bytes`` and ``sha256`` computed by reading the file back.
    """
    scheme, _, location = folder.partition(":")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            write_results = [_write_file(fs, root, **row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(write_results, schema=_WRITE_RESULT_SCHEMA)

    # Pickle this module by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("path", "content").mapInArrow(
        write_partition, "path STRING, size_bytes BIGINT, sha256 STRING"
    )


def _write_file(fs: FileSystem, root: str, path: str, content: bytes) -> dict:
    target_path = f"{root}/{path}"
    parent_dir = target_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, target_path)
    with fs.open_input_stream(target_path, compression=None) as stream:
        written_bytes = stream.readall()
    return {
        "path": path,
        "size_bytes": len(written_bytes),
        "sha256": hashlib.sha256(written_bytes).hexdigest(),
    }
