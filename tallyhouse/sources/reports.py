"""Write-once storage for delivered CSV reports, with this layout::

    ROOT/<destination>/export-<id>/report=<name>/part-....csv

Spark writes each export to a hidden staging directory, and each destination's output is then committed
with a single rename. Partially written reports are therefore never visible, provided that the file
system renames directories atomically.

Each export is read back once, and its row counts are recorded in the ``ROOT/_index`` table. After that,
only the export directories are listed, not the reports in them, unless a directory has changed. A large
run is split into several exports to bound the number of reports listed when one is read back.
"""

import hashlib
import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat_ws,
    format_string,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    xxhash64,
)

from tallyhouse.functions.columns import to_ddl_schema
from tallyhouse.operators.skew import dimension_join, repartition_for_write
from tallyhouse.sources.csv_files import WRITE_OPTIONS, csv_reader
from tallyhouse.sources.files import Folder, literal_path
from tallyhouse.sources.inputs import create_literal_df
from tallyhouse.sources.stored import LoadId, VersionedTable

REPORTS_PER_EXPORT = 50_000

_EXPORT_NAME_PATTERN = "export-[0-9a-f]{12,}"
_MAX_SLUG_LENGTH = 80


def report_name(*keys: str) -> Column:
    """Build a readable, path-safe name. A hash suffix prevents collisions between keys with the same slug."""
    slug = regexp_replace(concat_ws("-", *keys), "[^A-Za-z0-9.-]", "_")
    digest = substring(sha2(to_json(struct(*keys)), 256), 1, 24)
    return concat_ws("-", substring(slug, 1, _MAX_SLUG_LENGTH), digest)


def _sanitize_destination(destination: str) -> str:
    """Return a relative path, escaped to prevent path traversal and names that Spark treats as hidden."""
    parts = filter(None, destination.split("/"))
    return "/".join(
        re.sub(r"^[._]|:", lambda match: f"%{ord(match[0]):02X}", part)
        for part in parts
    )


def _read_folders(
    spark: SparkSession, paths: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    reader = csv_reader(spark).options(
        recursiveFileLookup=True, pathGlobFilter="part-*.csv"
    )
    df = reader.csv(list(map(literal_path, paths)), schema=to_ddl_schema(columns))
    return df.select(
        "*",
        regexp_extract("_metadata.file_path", "/report=([^/]+)/[^/]+$", 1).alias(
            "report"
        ),
    )


def read_reports(
    spark: SparkSession, root: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read all delivered reports, adding a ``report`` column with each row's report name."""
    return _read_folders(spark, [root], columns)


def _list_export_dirs(folder: Folder) -> dict[str, list[str]]:
    """Return each export's directories, keyed by a fingerprint that changes when a report is added or removed."""
    dirs_by_export = defaultdict(list)
    for relative_path, modified_at in (
        sorted(folder.find(_EXPORT_NAME_PATTERN)) if folder.exists() else ()
    ):
        dirs_by_export[relative_path.rpartition("/")[2]].append(
            (relative_path, modified_at)
        )
    return {
        hashlib.sha256(repr(entries).encode()).hexdigest()[:24]: [
            f"{folder.path}/{relative_path}" for relative_path, _ in entries
        ]
        for entries in dirs_by_export.values()
    }


def list_delivered_reports(
    spark: SparkSession, root: str, columns: Mapping[str, str]
) -> DataFrame:
    """List each ``report`` currently under ``root``, with the row count read back from it as ``report_rows``."""
    index_table = VersionedTable(spark, f"{root}/_index")
    exports = _list_export_dirs(Folder(spark, root))
    if not exports:
        return create_literal_df(
            spark, [], {"report": "string", "report_rows": "bigint"}
        )
    for fingerprint, paths in exports.items():
        if not index_table.has(LoadId(fingerprint)):
            counts = _read_folders(spark, paths, columns).groupBy("report").count()
            index_table.append(
                counts.withColumn("stamp", lit(fingerprint)), LoadId(fingerprint)
            )
    current_counts = index_table.read().filter(col("stamp").isin(*exports))
    return current_counts.groupBy("report").agg(F.sum("count").alias("report_rows"))


def export_reports(df: DataFrame, root: str) -> DataFrame:
    """Write each ``report`` to its ``destination``, skipping existing ones, and return `list_delivered_reports`."""
    spark = df.sparkSession
    folder = Folder(df.sparkSession, root)
    columns = dict(df.drop("destination", "report").dtypes)
    if folder.exists():
        df = dimension_join(
            df, list_delivered_reports(spark, root, columns), ["report"], "left_anti"
        )
    num_exports = (
        1 + df.agg(approx_count_distinct("report")).first()[0] // REPORTS_PER_EXPORT
    )
    run_id = uuid.uuid4().hex[:12]
    staging_dir = f"_drafts/{run_id}"
    export_path = format_string(
        f"%s/export-{run_id}%x", "destination", pmod(xxhash64("report"), num_exports)
    )
    partitioned_df = repartition_for_write(
        df.withColumn("destination", export_path), "report"
    )
    partitioned_df.write.partitionBy("destination", "report").options(
        **WRITE_OPTIONS
    ).csv(f"{folder.path}/{staging_dir}")
    for entry in folder.names(staging_dir):
        if entry.startswith("destination="):
            folder.move(
                f"{staging_dir}/{entry}",
                _sanitize_destination(unquote(entry.removeprefix("destination="))),
            )
    return list_delivered_reports(spark, root, columns)
