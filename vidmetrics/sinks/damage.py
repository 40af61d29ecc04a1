"""Detect and quarantine a table's corrupt data files."""

from __future__ import annotations

import logging
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmetrics.files import Location
from vidmetrics.sinks.partitioned import BUCKET_COLUMN
from vidmetrics.sinks.tables import SnapshotTable

log = logging.getLogger(__name__)

MAX_CONCURRENT_PROBES = 16

# Matches the end of a data file's URI: the partition path (capturing the date) and the file name.
_RELATIVE_PATH_PATTERN = rf"[^/]*=(\d+-\d+-\d+)(?:/{BUCKET_COLUMN}=\d+)?/[^/]+$"
# Errors from the file system client or the JVM do not indicate corruption, except for checksum and EOF exceptions.
_INFRASTRUCTURE_ERROR_PATTERN = re.compile(
    r"\A(?!\S*(Checksum|EOF)Exception)(\S*Error\b|.*(?<!parquet)\.hadoop\.)", re.S
)


@dataclass(frozen=True)
class CorruptFile:
    """An unreadable data file. `path` is relative to the table root."""

    path: str
    capture_date: str
    error: str


def find_corrupt_files(table: SnapshotTable) -> list[CorruptFile]:
    """Return the data files of `table` that cannot be read in full.

    One distributed scan decodes every value of every file. A file that yields no rows, or fewer than its footer
    reports, is then read on its own and reported as corrupt only if that also fails. Storage errors are re-raised.
    """
    if not table.dates():
        return []
    lenient_df = _scan(table, table.root, ignoreCorruptFiles="true")
    by_file = lenient_df.groupBy(F.col("_metadata.file_path").alias("uri"))
    decoded_stats = by_file.agg(
        F.count("*").alias("count"),
        F.bit_xor(F.xxhash64(*table.schema.names)).alias("checksum"),
    )
    # Keep the checksum in the result, or Spark would prune the columns instead of decoding them.
    valid_files = decoded_stats.join(by_file.count(), ["uri", "count"])
    paths_df = valid_files.select(
        F.regexp_extract("uri", _RELATIVE_PATH_PATTERN, 0).alias("path"), "checksum"
    )
    valid_paths = paths_df.toArrow()["path"].to_pylist()
    all_paths = {
        re.search(_RELATIVE_PATH_PATTERN, uri)[0] for uri in lenient_df.inputFiles()
    }
    with ThreadPoolExecutor(MAX_CONCURRENT_PROBES) as pool:
        probe_results = pool.map(
            partial(_probe, table),
            map(unquote, sorted(all_paths.difference(valid_paths))),
        )
    return [corrupt_file for corrupt_file in probe_results if corrupt_file]


def quarantine_files(
    table: SnapshotTable, corrupt_files: list[CorruptFile], folder: str
) -> None:
    """Move `corrupt_files` to the same relative paths under `folder`, each with a `.json` sidecar recording the error.

    Whatever corrupted them may also have deleted other files, so the table is always reindexed.
    """
    with table.writer():
        table.reindex()
        for file in corrupt_files:
            partition, _, name = file.path.rpartition("/")
            target = Location(table.spark, folder) / partition
            (target / f"{name}.json").write_json(asdict(file))
            (table.root / file.path).move_into(target)
            log.warning(
                "Moved the unreadable file %s to %s: %s", name, target.uri, file.error
            )


def _probe(table: SnapshotTable, path: str) -> CorruptFile | None:
    file = table.root / path
    capture_date = re.search(_RELATIVE_PATH_PATTERN, path)[1]
    if not file.size():
        return CorruptFile(path, capture_date, "The file has no bytes.")
    try:
        _scan(table, file, ignoreCorruptFiles="false").write.format("noop").mode(
            "overwrite"
        ).save()
    except Py4JJavaError as exc:
        root_cause = str(exc).rpartition("Caused by: ")[2]
        if "FAILED_READ_FILE" not in str(exc) or _INFRASTRUCTURE_ERROR_PATTERN.match(
            root_cause
        ):
            raise
        return CorruptFile(path, capture_date, root_cause.splitlines()[0])
    return None


def _scan(table: SnapshotTable, location: Location, **options: str) -> DataFrame:
    reader = table.spark.read.schema(table.schema).option(
        "parquet.page.verify-checksum.enabled", "true"
    )
    return reader.options(recursiveFileLookup="true", **options).parquet(location.uri)
