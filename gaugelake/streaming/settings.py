"""Ingest service settings and their validation before startup."""

import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from gaugelake.schema import DEFAULT_TOPIC
from gaugelake.sources.topic import BROKER_SCHEME, DEFAULT_PARTITIONS, Topic, open_topic
from gaugelake.streaming.runner import DEFAULT_TRIGGER_INTERVAL

STARTING_OFFSETS = ("earliest", "latest")
RULE_SETS = ("ingest", "strict")

_PATH_SETTINGS = (
    "lake_path",
    "lake_checkpoint",
    "dead_letter_path",
    "dead_letter_checkpoint",
)
_URI_PATTERN = re.compile(
    r"(?:(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<host>[^/]*))?)?(?P<path>.*)", re.S
)
_BUCKET_PATTERN = re.compile(r"[a-z0-9][a-z0-9.-]{1,61}[a-z0-9]")
_OBJECT_STORE_SCHEMES = ("s3", "s3a", "s3n", "gs", "oss")
_KAFKA_CONNECTOR_CLASS = "org.apache.spark.sql.kafka010.KafkaSourceProvider"
_INTERVAL_PATTERN = re.compile(
    r"(\s*\d+(\.\d+)?\s+(millisecond|second|minute|hour|day)s?\s*)+", re.I
)


class SettingsError(ValueError):
    """Raised when the settings are invalid. ``faults`` lists every validation error."""

    def __init__(self, errors: list[str]):
        super().__init__(
            "faulty settings:" + "".join(f"\n- {error}" for error in errors)
        )
        self.faults = errors


@dataclass(frozen=True)
class IngestSettings:
    """Source, sink and trigger settings for the ingest service.

    ``source`` is ``kafka://host:port`` or a path to message files. Paths may be local or on any
    Hadoop-compatible file system, such as ``s3a://bucket/prefix``; credentials come from the Hadoop
    configuration. With ``rules="strict"``, dead letters also include their position in the topic
    and the first rule they violate. ``optional_fields`` extends the lake schema with the fields
    that newer devices send.
    """

    source: str
    lake_path: str
    lake_checkpoint: str
    dead_letter_path: str
    dead_letter_checkpoint: str
    topic: str = DEFAULT_TOPIC
    starting_offsets: str = "latest"
    trigger_interval: str = DEFAULT_TRIGGER_INTERVAL
    partitions: int = DEFAULT_PARTITIONS
    batch_limit: int | None = None
    rules: str = "ingest"
    optional_fields: bool = False
    progress_path: str | None = None

    @classmethod
    def under(cls, base_dir: str, source: str, **overrides) -> "IngestSettings":
        """Create settings with both outputs and both checkpoints under ``base_dir``."""
        paths = {
            "lake_path": f"{base_dir}/lake",
            "lake_checkpoint": f"{base_dir}/checkpoints/lake",
            "dead_letter_path": f"{base_dir}/dead_letters",
            "dead_letter_checkpoint": f"{base_dir}/checkpoints/dead_letters",
        }
        return cls(source, **{**paths, **overrides})

    def open_topic(self) -> Topic:
        """Open the configured topic."""
        return open_topic(self.source, self.topic, self.partitions, self.batch_limit)

    def check(self) -> None:
        """Validate the settings, raising a single ``SettingsError`` that lists all errors."""
        errors = [*self._value_faults(), *self._path_faults()]
        if errors:
            raise SettingsError(errors)

    def check_connectors(self, spark: SparkSession) -> None:
        """Raise a ``SettingsError`` listing any required connectors missing from the session."""
        errors = []
        for scheme in sorted(
            {_get_scheme(uri) for uri in self._places().values()} - {"file"}
        ):
            if scheme == "kafka":
                if not spark._jvm.org.apache.spark.util.Utils.classIsLoadable(
                    _KAFKA_CONNECTOR_CLASS
                ):
                    package = (
                        f"org.apache.spark:spark-sql-kafka-0-10_2.13:{spark.version}"
                    )
                    errors.append(
                        f"there is no connector for kafka://; add the package {package}"
                    )
            elif not _has_file_system(spark, scheme):
                version = spark._jvm.org.apache.hadoop.util.VersionInfo.getVersion()
                hint = f"; add the package org.apache.hadoop:hadoop-aws:{version}"
                errors.append(
                    f"there is no connector for {scheme}://" + hint * (scheme == "s3a")
                )
        if errors:
            raise SettingsError(errors)

    def _places(self) -> dict[str, str]:
        uris = {
            name: getattr(self, name)
            for name in ("source", *_PATH_SETTINGS, "progress_path")
        }
        return {name: uri.strip() for name, uri in uris.items() if not _is_blank(uri)}

    def _value_faults(self) -> Iterator[str]:
        for name in ("source", "topic", *_PATH_SETTINGS):
            if _is_blank(getattr(self, name)):
                yield f"{name} is empty"
        if self.source and self.source.strip() == BROKER_SCHEME:
            yield "source names no broker"
        for name, choices in (
            ("starting_offsets", STARTING_OFFSETS),
            ("rules", RULE_SETS),
        ):
            if getattr(self, name) not in choices:
                yield f"{name} is {getattr(self, name)!r}, not {' or '.join(choices)}"
        if not _INTERVAL_PATTERN.fullmatch(self.trigger_interval or ""):
            yield f"trigger_interval is {self.trigger_interval!r}, not a time such as '30 seconds'"
        for name in ("partitions", "batch_limit"):
            if getattr(self, name) is not None and getattr(self, name) < 1:
                yield f"{name} is below 1"
        if self.optional_fields and self.rules == "strict":
            yield "optional_fields is set, but the strict rules allow no extra keys"

    def _path_faults(self) -> Iterator[str]:
        for name, uri in self._places().items():
            bucket = _URI_PATTERN.fullmatch(uri)["host"]
            if _get_scheme(uri) not in _OBJECT_STORE_SCHEMES:
                continue
            if not bucket or bucket.endswith(":"):
                yield f"{name} names no bucket"
            elif not _BUCKET_PATTERN.fullmatch(bucket):
                yield f"{name} has the malformed bucket name {bucket.rpartition('@')[2]!r}"
        paths = {
            name: _normalize_uri(uri)
            for name, uri in self._places().items()
            if name != "source"
        }
        for (name, path), (other_name, other_path) in combinations(paths.items(), 2):
            if path == other_path:
                yield f"{name} and {other_name} are the same path"
            elif path.startswith(other_path) or other_path.startswith(path):
                yield f"{name} and {other_name} lie one inside the other"


def _is_blank(text: str | None) -> bool:
    return not text or text.isspace()


def _get_scheme(uri: str) -> str:
    return (_URI_PATTERN.fullmatch(uri)["scheme"] or "file").lower()


def _has_file_system(spark: SparkSession, scheme: str) -> bool:
    hadoop_fs = spark._jvm.org.apache.hadoop.fs.FileSystem
    try:
        hadoop_fs.getFileSystemClass(scheme, spark._jsc.hadoopConfiguration())
    except (Py4JError, PySparkException):
        return False
    return True


def _normalize_uri(uri: str) -> str:
    """Return the canonical form of a URI, with a trailing slash."""
    parts = _URI_PATTERN.fullmatch(uri)
    path = posixpath.normpath(parts["path"] or "/").rstrip("/")
    return f"{_get_scheme(uri)}://{parts['host'] or ''}{path}/"
