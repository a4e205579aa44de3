"""Helpers for Python workers on executors: package distribution and file access."""

import io
import threading
import zipfile
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote, urlsplit

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from erario.sources.files import TemporaryFolder
from erario.sources.scratch import get_shared_folder

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``erario`` importable on executors where it isn't installed, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # If the package isn't a directory, it came from an archive, which Spark already ships.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        target = (
            TemporaryFolder(get_shared_folder(spark), "code").location
            / "erario-sources.zip"
        )
        target.create(buffer.getvalue())
        sc.addPyFile(target.uri())
        _shipped_app_ids.add(sc.applicationId)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Spark URI, which is not percent-encoded."""
    parsed_uri = urlsplit(uri)
    path = uri.partition(":")[2].removeprefix(f"//{parsed_uri.netloc}")
    scheme = {"s3a": "s3"}.get(parsed_uri.scheme, parsed_uri.scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{parsed_uri.netloc}{quote(path)}")


def iter_slice_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return slice bounds. A slice may exceed ``target_size`` by less than its last item's size."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)])
