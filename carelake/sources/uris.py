"""Direct file access by Hadoop-style URI for tasks that read or write plain bytes."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

S3_SETTINGS = ("endpoint", "access.key", "secret.key", "session.token", "endpoint.region", "connection.ssl.enabled")


def storage_settings(spark: SparkSession) -> dict[str, str]:
    """The session's object-storage settings, ready to travel with a task."""
    found = {key: spark.conf.get(f"spark.hadoop.fs.s3a.{key}", None) for key in S3_SETTINGS}
    return {key: value for key, value in found.items() if value}


def s3_options(settings: dict[str, str]) -> dict[str, str]:
    """pyarrow's options for the given settings; a custom endpoint is addressed by path, as pyarrow does by default."""
    names = {"access.key": "access_key", "secret.key": "secret_key", "session.token": "session_token", "endpoint.region": "region"}
    options = {names[key]: value for key, value in settings.items() if key in names}
    if endpoint := settings.get("endpoint"):
        scheme, _, host = endpoint.rpartition("://")
        options["endpoint_override"] = host.rstrip("/")
        options["scheme"] = scheme or ("http" if settings.get("connection.ssl.enabled") == "false" else "https")
    return options


def local_or_store_path(uri: str) -> tuple[str, str]:
    """The scheme and the path that the scheme's file system expects.

    ``file:/x``, ``file:///x`` and ``/x`` all name the local path ``/x``; ``s3a``, ``s3n`` and ``s3`` name ``bucket/key``.
    """
    parts = urlsplit(uri) if ":/" in uri else None
    if parts is None or parts.scheme == "file":
        return "file", uri if parts is None else unquote(uri[len("file:"):].replace("///", "/", 1))
    if parts.scheme in ("s3a", "s3n", "s3"):
        return "s3", uri.split("://", 1)[1]
    return parts.scheme, uri


def file_system(uri: str, settings: dict[str, str] | None = None) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path within it."""
    scheme, path = local_or_store_path(uri)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    if scheme == "s3":
        return fs.S3FileSystem(**s3_options(settings or {})), path
    return fs.FileSystem.from_uri(uri)
