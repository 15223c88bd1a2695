"""Layered tables: catalog schemas for the raw, testing, staging and warehouse layers.

A published table ``layer.name`` is a catalog view over one immutable version table
``layer.name__v<stamp>``. A write produces a new version and then replaces the view in a
single catalog operation, so readers see the old content until the new one is complete,
and a failed or rejected write changes nothing. The view keeps the version's partition
column, so filters on it still prune directories.

A version's name carries the time it was written. Superseded versions are kept until
``retention.expire_versions`` deletes them.

A table may also be made of parts, such as years: ``publish_parts`` writes only the parts that
changed, and the view reads every part from the version that holds it. Tables that belong together
are replaced at one moment by ``switch_together``.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PROPERTY = "gatehouse.version"
PARTS_PROPERTY = "gatehouse.parts"
RELEASE_PROPERTY = "gatehouse.release"
_EPOCH = dt.datetime(1970, 1, 1)

# Folder of every version that this process began to write. Only these may be deleted.
_written: dict[str, str] = {}


class TableNotEmptyError(RuntimeError):
    """A write-if-empty target already holds rows."""


class TableMissingError(RuntimeError):
    """A write-never-create target does not exist."""


def _quote(identifier: str) -> str:
    return ".".join(f"`{part}`" for part in identifier.split("."))


def beside(folder: str, purpose: str) -> str:
    """A fresh hidden folder next to ``folder``."""
    parent, name = folder.rstrip("/").rsplit("/", 1)
    return f"{parent}/.{name}-{purpose}-{time.time_ns():020d}{uuid.uuid4().hex[:6]}"


def file_system(spark: SparkSession, folder: str):
    """The file system that holds ``folder``, and the folder as its path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def restore_folder(spark: SparkSession, target: str) -> bool:
    """Bring back the newest copy set aside if a run died before it replaced ``target``."""
    files, place = file_system(spark, target)
    if files.exists(place):
        return False
    aside = place.getParent().suffix(f"/.{place.getName()}-superseded-*")
    copies = sorted(files.globStatus(aside) or [], key=lambda copy: copy.getPath().getName())
    return bool(copies) and files.rename(copies[-1].getPath(), place)


def replace_folder(spark: SparkSession, fresh: str, target: str) -> None:
    """Move the complete folder ``fresh`` to ``target``, setting an earlier one aside."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    new, place = hadoop.Path(fresh), hadoop.Path(target)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    aside = hadoop.Path(beside(target, "superseded"))
    earlier = files.exists(place)
    if earlier and not files.rename(place, aside):
        raise OSError(f"cannot set {target} aside")
    if not files.rename(new, place):
        if earlier:
            files.rename(aside, place)
        raise OSError(f"cannot move {fresh} to {target}")


@dataclass(frozen=True)
class Lakehouse:
    """Where each layer lives.

    ``root`` is a shared folder (object store or distributed file system) that holds the
    raw zone and the data of every catalog schema. ``namespace`` prefixes schema names so
    that environments, or independent runs, never share tables.
    """

    root: str
    namespace: str = ""

    def raw_path(self, table: str) -> str:
        """Folder of a raw table: ``<root>/raw/<table>.parquet``."""
        return f"{self.root.rstrip('/')}/raw/{table}.parquet"

    def schema(self, layer: str) -> str:
        return f"{self.namespace}{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.schema(layer)}.{name}"

    def create_layer(self, spark: SparkSession, layer: str) -> str:
        """Create the layer's schema if it is missing, stored under the root."""
        schema = self.schema(layer)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` "
                  f"LOCATION '{self.root.rstrip('/')}/schemas/{schema}'")
        return schema

    def drop_layer(self, spark: SparkSession, layer: str) -> None:
        """Drop a layer's schema with all its tables and data."""
        spark.sql(f"DROP SCHEMA IF EXISTS `{self.schema(layer)}` CASCADE")

    def layer_exists(self, spark: SparkSession, layer: str) -> bool:
        return spark.catalog.databaseExists(self.schema(layer))


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog knows ``name`` (a published view or a version table)."""
    return spark.catalog.tableExists(name)


def current_version(spark: SparkSession, name: str) -> str | None:
    """Version table that the published view ``name`` reads, or None if unpublished."""
    return table_property(spark, name, VERSION_PROPERTY)


def versions_read(spark: SparkSession, name: str) -> set[str]:
    """All version tables that readers of ``name`` see: one, or those that hold its parts."""
    parts = table_property(spark, name, PARTS_PROPERTY)
    if parts:
        return set(json.loads(parts).values())
    version = current_version(spark, name)
    return {version} if version else set()


def table_versions(spark: SparkSession, name: str) -> list[str]:
    """All version tables of ``name``, oldest first, the current one included."""
    schema, table = name.rsplit(".", 1)
    found = [t.name for t in spark.catalog.listTables(schema)
             if t.name.startswith(f"{table}__v")]
    return [f"{schema}.{t}" for t in sorted(found)]


def _new_version(spark: SparkSession, name: str, written_at: dt.datetime | None = None) -> str:
    """Begin a version of ``name``: its name sorts by time, and its folder marks the begun write."""
    if written_at is None:
        stamp = time.time_ns()
    else:
        stamp = (written_at - _EPOCH) // dt.timedelta(microseconds=1) * 1000
    version = f"{name}__v{stamp:020d}{uuid.uuid4().hex[:6]}"
    folder = f"{schema_folder(spark, name)}/{version.rsplit('.', 1)[1]}"
    files, place = file_system(spark, folder)
    files.mkdirs(place)
    _written[version] = folder
    return version


def schema_folder(spark: SparkSession, name: str) -> str:
    """Where the versions of table ``name`` are stored."""
    return spark.catalog.getDatabase(name.rsplit(".", 1)[0]).locationUri.rstrip("/")


def version_time(version: str) -> dt.datetime:
    """When a version was written, or its write begun, in UTC without a zone."""
    nanoseconds = int(version.rsplit("__v", 1)[1][:20])
    return _EPOCH + dt.timedelta(microseconds=nanoseconds // 1000)


def may_delete(version: str) -> bool:
    """Whether this process wrote the version; the library deletes no others."""
    return version in _written


def delete_version(spark: SparkSession, version: str) -> None:
    """Delete the data of a version that this process wrote, finished or not."""
    folder = _written[version]
    spark.sql(f"DROP TABLE IF EXISTS {_quote(version)}")
    files, place = file_system(spark, folder)
    files.delete(place, True)


def _point(spark: SparkSession, name: str, version: str,
           properties: dict[str, str] | None = None) -> None:
    _define(spark, name, f"SELECT * FROM {_quote(version)}",
            {VERSION_PROPERTY: version, **(properties or {})})


def _define(spark: SparkSession, name: str, query: str, properties: dict[str, str]) -> None:
    listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} TBLPROPERTIES ({listed}) AS {query}")


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A property recorded on the published view ``name``, or None."""
    if not table_exists(spark, name):
        return None
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)} ('{key}')").collect()
    if not rows or "does not have property" in rows[0]["value"]:
        return None
    return rows[0]["value"]


def publish(df: DataFrame, name: str, partition_by: Sequence[str] = (),
            validate: Callable[[DataFrame], None] | None = None,
            rebalance: bool = True, version_of: str | None = None,
            properties: dict[str, str] | None = None,
            written_at: dt.datetime | None = None) -> str:
    """Replace the whole content of ``name`` with ``df``, failure-safe.

    The rows are written once, as a new version. ``validate`` then runs on the written
    version, so it checks exactly the rows that would be published; if it raises, the
    view is left as it was. Only then does the view switch to the new version. With
    ``partition_by``, rows are rebalanced on the partition columns before the write:
    adaptive execution splits large partition values over several tasks, so one hot year
    does not become one task, and each task writes few files.

    ``version_of`` stores the version as a version of another table (for example the
    staging table a validated load may be promoted to; see ``promote``) while ``name``
    still reads it. ``properties`` are recorded on the view with the version, in the
    same catalog operation. ``written_at`` (UTC, without a zone) is the time that counts as the
    version's age, by default now.
    """
    spark = df.sparkSession
    version = write_version(df, version_of or name, partition_by, validate, rebalance, written_at)
    _point(spark, name, version, properties)
    return version


def write_version(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                   validate: Callable[[DataFrame], None] | None = None, rebalance: bool = True,
                   written_at: dt.datetime | None = None) -> str:
    """Store ``df`` as a new version of ``name`` that nobody reads yet."""
    spark = df.sparkSession
    version = _new_version(spark, name, written_at)
    writer_df = df
    if partition_by and rebalance:
        writer_df = df.hint("rebalance", *partition_by)
    writer = writer_df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(version)
        if validate is not None:
            validate(spark.table(version))
    except BaseException:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(version)}")
        raise
    return version


def publish_parts(df: DataFrame, name: str, column: str, parts: Collection | None = None,
                  properties: dict[str, str] | None = None) -> str | None:
    """Replace some ``parts`` of table ``name``, those being the values of ``column``.

    ``df`` holds the new rows of these parts, of which one may be None; by default it replaces the
    whole table. They are written as one version, partitioned by ``column``. The view then reads
    these parts from it and every other part from where it was, all in one switch. Parts are few,
    such as years: each is listed in the view. Returns the new version, or None if nothing changed.
    """
    spark = df.sparkSession
    held = json.loads(table_property(spark, name, PARTS_PROPERTY) or "{}") if parts is not None else {}
    version = None
    if parts is None or parts or not held:
        version = write_version(df, name, [column])
        if parts is None or not held:
            parts = [row[0] for row in spark.table(version).select(column).distinct().collect()]
        held |= {json.dumps(part): version for part in parts}
    by_version: dict[str, list] = {}
    for part, holder in held.items():
        by_version.setdefault(holder, []).append(json.loads(part))
    queries = []
    for holder, own in sorted(by_version.items()):
        listed = ", ".join(repr(part) for part in own if part is not None)
        tests = [f"`{column}` IN ({listed})"] if listed else []
        tests += [f"`{column}` IS NULL"] if None in own else []
        queries.append(f"SELECT * FROM {_quote(holder)} WHERE {' OR '.join(tests)}")
    _define(spark, name, " UNION ALL ".join(queries) or f"SELECT * FROM {_quote(version)}",
            {PARTS_PROPERTY: json.dumps(held), **(properties or {})})
    return version


def promote(spark: SparkSession, source: str, target: str) -> str:
    """Make ``target`` read exactly what ``source`` reads, copying only when needed.

    When the source's current version is already stored as a version of ``target`` (a
    load written with ``version_of=target``), promotion switches the target's view to it
    without rewriting any data; otherwise the rows are copied as a new version.
    """
    version = current_version(spark, source)
    if version is not None and version.startswith(f"{target}__v"):
        _point(spark, target, version)
        return version
    return copy_table(spark, source, target)


def switch_version(spark: SparkSession, name: str, version: str) -> None:
    """Let readers of ``name`` see another of its finished versions."""
    _point(spark, name, version)


def switch_together(spark: SparkSession, versions: Mapping[str, str], release: str) -> None:
    """Let readers of several tables see new versions, all from the same moment on.

    ``versions`` names the finished version of each table, and ``release`` a view that they share. It
    holds one word, and each table's view reads the version that belongs to this word. First every
    view learns its new version, then the word changes, which is a single catalog operation. A run
    that stops before it leaves all tables as they were; one that stops after it has replaced all.
    Spark folds the word into the query's plan, so only the version that counts is scanned. A table's
    columns stay the same from release to release. Before the first release the tables are empty.
    """
    if not table_exists(spark, release):
        _define(spark, release, "SELECT 'none' AS release", {RELEASE_PROPERTY: "none"})
    before, after = table_property(spark, release, RELEASE_PROPERTY), uuid.uuid4().hex

    def read_by_release(name: str, held: dict[str, str], properties: dict[str, str]) -> None:
        _define(spark, name, " UNION ALL ".join(
            f"SELECT * FROM {_quote(version)} WHERE (SELECT release FROM {_quote(release)}) = '{word}'"
            for word, version in held.items()), properties)

    for name, version in versions.items():
        held = json.loads(table_property(spark, name, PARTS_PROPERTY) or "{}")
        earlier = held.get(before) or current_version(spark, name)
        held = {before: earlier, after: version} if earlier else {after: version}
        read_by_release(name, held, {PARTS_PROPERTY: json.dumps(held)})
    _define(spark, release, f"SELECT '{after}' AS release", {RELEASE_PROPERTY: after})
    for name, version in versions.items():  # the earlier versions are superseded from now on
        read_by_release(name, {after: version}, {VERSION_PROPERTY: version})


def discard_unpublished(spark: SparkSession, source: str, target: str) -> None:
    """Drop the version behind ``source`` if it was stored for ``target`` and never promoted."""
    version = current_version(spark, source)
    if (version is not None and version.startswith(f"{target}__v")
            and current_version(spark, target) != version):
        spark.sql(f"DROP TABLE IF EXISTS {_quote(version)}")


def create_empty_table(spark: SparkSession, name: str, schema: StructType,
                       partition_by: Sequence[str] = ()) -> bool:
    """Create ``name`` as an empty table of ``schema`` if it is absent.

    Returns True when the table was created. An existing table is left unchanged.
    """
    if table_exists(spark, name):
        return False
    publish(spark.createDataFrame([], schema), name, partition_by, rebalance=False)
    return True


def overwrite(df: DataFrame, name: str, partition_by: Sequence[str] = (),
              create_if_needed: bool = True) -> str:
    """Write with the replace disposition; optionally refuse to create a missing table."""
    if not create_if_needed and not table_exists(df.sparkSession, name):
        raise TableMissingError(f"table {name} does not exist")
    return publish(df, name, partition_by)


def append(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> str:
    """Add rows to ``name``, creating it on the first append.

    Rows go into the current version in one job; the file commit makes them visible
    together, and earlier rows are never rewritten.
    """
    spark = df.sparkSession
    version = current_version(spark, name)
    if version is None:
        return publish(df, name, partition_by)
    target_columns = spark.table(version).columns
    df.select(*target_columns).write.insertInto(version)
    return version


def write_if_empty(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> str:
    """Write only when ``name`` is absent or holds no rows; otherwise raise and keep it."""
    spark = df.sparkSession
    if table_exists(spark, name) and not spark.table(name).isEmpty():
        raise TableNotEmptyError(f"table {name} already holds rows")
    return publish(df, name, partition_by)


def copy_table(spark: SparkSession, source: str, target: str,
               partition_by: Sequence[str] = ()) -> str:
    """Replace ``target`` with the rows of ``source`` as one unit; the source is unchanged."""
    return publish(spark.table(source), target, partition_by)


def upsert(batch: DataFrame, name: str, keys: Sequence[str],
           partition_by: Sequence[str] = ()) -> str:
    """Merge ``batch`` into ``name`` by ``keys``: update matches, insert the rest.

    The result has one row per key: the batch's row where the key is in the batch (one
    of its rows when a key repeats), else the existing row. The merged content is written
    as a new version, so a re-run with the same batch produces the same table.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(list(keys))
    if not table_exists(spark, name):
        return publish(fresh, name, partition_by)
    current = spark.table(name)
    kept = current.join(fresh.select(*keys), list(keys), "left_anti")
    merged = kept.unionByName(fresh.select(*current.columns))
    return publish(merged, name, partition_by)
