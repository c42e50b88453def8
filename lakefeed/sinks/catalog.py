"""Session-catalog registration of written tables.

A copy-on-write table is registered as an external Parquet table over its data
folder with the source columns and its partition columns (bookkeeping columns
stay out of the catalog schema).  New source columns are added with ``ALTER
TABLE ... ADD COLUMNS`` and new partition folders are picked up with
``recoverPartitions``, without which a partitioned table reads empty.

A merge-on-read table is registered as a view that merges its base with the
pending changes.  The view reads two external tables, ``<name>__base`` and
``<name>__log``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from lakefeed.sinks.keyed_table import BATCH, BUCKET, COMMIT, KEY, KeyedTable

# The property by which a view tells whose table it shows.
OWNER = "lakefeed.path"


class ForeignTable(RuntimeError):
    """The catalog holds another table under the name."""


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def registered_path(spark: SparkSession, database: str, name: str) -> str | None:
    """The folder a catalog table or view of this library shows; empty for any other table, None if there is none."""
    if not spark.catalog.tableExists(f"{quote(database)}.{quote(name)}"):
        return None
    full = f"{quote(database)}.{quote(name)}"
    if spark.catalog.getTable(full).tableType == "VIEW":
        found = spark.sql(f"SHOW TBLPROPERTIES {full}").where(f"key = '{OWNER}'").first()
        return found["value"] if found else ""
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").where("col_name = 'Location'").first()
    return location["data_type"] if location else ""


def _plain(path: str) -> str:
    """A path without its scheme and repeated slashes, as catalogs write the same folder in several ways."""
    return "/" + "/".join(p for p in path.split(":", 1)[-1].split("/") if p)


def check_own(spark: SparkSession, database: str, name: str, path: str) -> bool:
    """Whether the name is registered for this folder; raises if it belongs to another table."""
    found = registered_path(spark, database, name)
    if found is not None and _plain(found) != _plain(path):
        raise ForeignTable(f"{database}.{name} is another table in the catalog; it stays as it is")
    return found is not None


def _external(spark: SparkSession, database: str, name: str, path: str, data: list[T.StructField], parts: list[T.StructField]) -> None:
    """Create an external table over a folder, or add its new columns."""
    full = f"{quote(database)}.{quote(name)}"
    if not check_own(spark, database, name, path):
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in [*data, *parts])
        partitioned = f"PARTITIONED BY ({', '.join(quote(p.name) for p in parts)})" if parts else ""
        spark.sql(f"CREATE TABLE {full} ({cols}) USING parquet {partitioned} LOCATION {literal(path)}")
        return
    known = {f.name.lower() for f in spark.table(full).schema.fields}
    new = [f for f in data if f.name.lower() not in known]
    if new:
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({cols})")


def register(spark: SparkSession, table: KeyedTable, database: str, name: str,
             partitions: list[tuple] | None = None, database_location: str | None = None) -> str:
    """Create or update ``database.name`` for ``table``; return the full name.

    ``partitions`` are the partition values a batch wrote, when the caller
    knows them: only those are added.  Otherwise the table's folders are
    scanned for partitions (``recoverPartitions``).  A missing database is
    created at ``database_location`` when given (beside the tables), else in
    the session's warehouse.  A table that the catalog already holds for another
    folder raises :class:`ForeignTable`.
    """
    if not spark.catalog.databaseExists(database):
        where = f" LOCATION {literal(database_location)}" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{where}")
    if table.options.table_type == "mor" and table.options.write_mode == "upsert":
        return _register_merged(spark, table, database, name)
    full = f"{quote(database)}.{quote(name)}"
    schema = table.schema(with_batch=table.options.write_mode == "insert")
    parts = [*table.physical_partitions]
    if table.options.write_mode == "insert":
        parts.append(BATCH)
    hidden = {f for f in schema.fieldNames() if f.startswith("_lf_") and f not in (BATCH, BUCKET)}
    data_fields = [f for f in schema.fields if f.name not in hidden and f.name not in parts]
    _external(spark, database, name, table.data_path, data_fields, [schema[p] for p in parts])
    if parts and partitions is not None and len(partitions[0] if partitions else parts) == len(parts):
        specs = " ".join(
            "PARTITION (" + ", ".join(f"{quote(p)} = {literal(v)}" for p, v in zip(parts, values)) + ")"
            for values in partitions if all(v is not None for v in values)
        )
        if specs:
            spark.sql(f"ALTER TABLE {full} ADD IF NOT EXISTS {specs}")
        spark.catalog.refreshTable(f"{database}.{name}")
    elif parts:
        spark.catalog.recoverPartitions(f"{database}.{name}")
    else:
        spark.catalog.refreshTable(f"{database}.{name}")
    return f"{database}.{name}"


def _register_merged(spark: SparkSession, table: KeyedTable, database: str, name: str) -> str:
    """Register a merge-on-read table as a view over its base and its log."""
    check_own(spark, database, name, table.path)
    meta = table.meta()
    schema, parts = table.schema(meta.columns), table.physical_partitions
    data = [f for f in schema.fields if f.name not in parts]
    batch = [T.StructField(BATCH, T.LongType())]
    for suffix, path, fields, by in (("base", table.data_path, data, [schema[p] for p in parts]),
                                     ("log", table.log_path, [*data, *(schema[p] for p in parts)], batch)):
        table.fs.mkdirs(path)
        _external(spark, database, f"{name}__{suffix}", path, fields, by)
        if by:  # folders can also have gone
            spark.sql(f"MSCK REPAIR TABLE {quote(database)}.{quote(f'{name}__{suffix}')} SYNC PARTITIONS")
        spark.catalog.refreshTable(f"{quote(database)}.{quote(f'{name}__{suffix}')}")
    spark.sql(f"CREATE OR REPLACE VIEW {quote(database)}.{quote(name)} TBLPROPERTIES ({literal(OWNER)} = {literal(table.path)}) AS "
              + merged_view_sql(table, database, name))
    return f"{database}.{name}"


def merged_view_sql(table: KeyedTable, database: str, name: str) -> str:
    """SQL for the current rows of a merge-on-read table.

    Base rows that no pending change can touch pass through; the rest are
    merged with the pending log.  They are told apart by partition or, where keys
    are unique table-wide or there are no partitions, by key.
    """
    meta, parts = table.meta(), list(table.options.partition_by)
    values = [f.name for f in table.schema(meta.columns).fields if not f.name.startswith("_lf_") and f.name not in parts]
    base, log = (f"{quote(database)}.{quote(f'{name}__{s}')}" for s in ("base", "log"))
    pending = "true"
    if meta.compacted_through is not None:
        batch, commit = meta.compacted_through
        pending = f"({BATCH} > {batch} OR ({BATCH} = {batch} AND {COMMIT} > {commit}))"
    reach = parts if parts and table.options.key_scope == "partition" else [KEY]
    touched = f"(SELECT DISTINCT {', '.join(map(quote, reach))} FROM {log} WHERE {pending}) AS t"
    same = " AND ".join(f"b.{quote(c)} <=> t.{quote(c)}" for c in reach)
    ids = table.id_columns
    picked = [c for c in [*values, *parts] if c not in ids]
    every = ", ".join(quote(c) for c in dict.fromkeys([*ids, *picked, *table.order_columns]))
    winner = f"max_by(struct({', '.join(map(quote, picked)) or 'true'}), struct({', '.join(map(quote, table.order_columns))})) AS w"
    # the empty text is stored as one control character, see folder_text
    sent = lambda c, at: f"if(translate({at}, '\\u0001', '') = '', substring({at}, 2), {at}) AS {quote(c)}"
    shown = lambda at: ", ".join([*(f"{at(c)} AS {quote(c)}" for c in values), *(sent(c, at(c)) for c in parts)])
    return (f"SELECT {shown(lambda c: 'b.' + quote(c))} FROM {base} AS b LEFT ANTI JOIN {touched} ON {same} "
            f"UNION ALL SELECT {shown(lambda c: quote(c) if c in ids else 'w.' + quote(c))} FROM ("
            f"SELECT {', '.join(map(quote, ids))}, {winner} FROM ("
            f"SELECT {every} FROM {base} AS b LEFT SEMI JOIN {touched} ON {same} UNION ALL SELECT {every} FROM {log} WHERE {pending}) "
            f"GROUP BY {', '.join(map(quote, ids))})")
