"""Direct file I/O from Spark tasks on a mounted filesystem, HDFS or an object store."""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from ticketloom.sources.filesystem import Folder


def require_empty_folder_uri(spark: SparkSession, path: str) -> str:
    """Return the URI that tasks use to access an output folder. Raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.find("*"):
        raise FileExistsError(f"{path} is not empty")
    return folder.uri()


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate tasks never expose a partial file."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    folder, name = posixpath.split(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file as an input stream, decompressing it if its name ends in ``.gz``."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_stream(path)


def mappable_folder(spark: SparkSession, path: str) -> Callable[[], str]:
    """Return a function that resolves a shared folder to a local path where tasks can memory-map its files.

    A mounted folder is mapped in place. For any other store, Spark downloads the folder once per executor under its
    base name, which must therefore be unique within the application.
    """
    uri = Folder(spark, path).uri()
    if uri.startswith("file:"):
        return lambda: fs.FileSystem.from_uri(uri)[1]
    spark.sparkContext.addFile(uri, recursive=True)
    return lambda: SparkFiles.get(unquote(posixpath.basename(uri)))
