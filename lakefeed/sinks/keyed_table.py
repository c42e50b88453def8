"""Keyed, partitioned Parquet tables written one batch at a time.

A table lives under one folder:

* ``data/``  the base rows, partitioned by the table's partition columns (and
  by ``_lf_bucket`` when the table is bucketed by key);
* ``log/``   merge-on-read change log, partitioned by ``_lf_batch``;
* ``_lf_meta.json``  columns seen so far, the owning stream, the last finished
  batch and the compaction mark;
* ``_lf_staging/``  copy-on-write results waiting to be published.

Write modes:

* ``insert``: append every change, no key lookup.  Rows land in
  ``.../_lf_batch=<id>`` folders through dynamic partition overwrite, so a
  replayed batch rewrites its own folders and adds nothing.
* ``upsert`` on a copy-on-write table: merge the batch with the stored rows
  of the partitions it touches, stage the rewritten partitions, then publish
  them.  A replay finds the staged result and republishes it.
* ``upsert`` on a merge-on-read table: append the batch to the change log;
  reads merge base and pending log; every ``compact_every`` commits the
  pending log is folded into the base (copy-on-write on the touched
  partitions only).

Rows carry bookkeeping columns (``_lf_*``): the record key text, the ordering
value, the commit and the message position, which settle conflicts the same
way in every write path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakefeed.operators.merge import EVENT_TIME, LAST_WRITE, change_feed, keep_latest
from lakefeed.sinks.fs import FileSystem

KEY, ORD, COMMIT, TS, PART, OFF, POS, OP, TOPIC = (
    "_lf_key", "_lf_ord", "_lf_commit", "_lf_ts", "_lf_part", "_lf_off", "_lf_pos", "_lf_op", "_lf_topic",
)
BATCH, BUCKET = "_lf_batch", "_lf_bucket"
BOOKKEEPING = (KEY, ORD, COMMIT, TS, PART, OFF, POS, OP, TOPIC)
RESERVED = (*BOOKKEEPING, BATCH, BUCKET)
SEQ = (TS, PART, OFF, POS, TOPIC)
MESSAGE = (TOPIC, PART, OFF)  # what identifies a message
BOOKKEEPING_TYPES = {
    KEY: T.StringType(), ORD: T.StringType(), COMMIT: T.LongType(), TS: T.TimestampType(),
    PART: T.IntegerType(), OFF: T.LongType(), POS: T.IntegerType(), OP: T.StringType(),
    TOPIC: T.StringType(),
}
# Types an ordering value may be compared as.
ORD_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType(),
             "timestamp": T.TimestampType()}
# Characters Hive-style partition folders escape as %XX.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(i) for i in range(1, 32)}
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_dir_name(column: str, value) -> str:
    if value is None:
        return f"{column}={NULL_PARTITION}"
    text = "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in str(value))
    return f"{column}={text}"


def folder_text(value: Column) -> Column:
    """A partition value as stored.

    Spark reads the folder of an empty text back as null.  Texts of nothing
    but U+0001, the empty one included, are therefore stored with one more.
    """
    return F.when(F.translate(value, "\x01", "") == "", F.concat(value, F.lit("\x01"))).otherwise(value)


def text_of_folder(value: Column) -> Column:
    """The partition value that :func:`folder_text` stored."""
    return F.when(F.translate(value, "\x01", "") == "", F.substring(value, 2, 1 << 30)).otherwise(value)


# Rows one writer task should take at most; a larger partition is split over more tasks.
ROWS_PER_TASK = 1_000_000
# A partition with fewer rows is never split, so that its files don't get small.
ROWS_TO_SPLIT = 100_000


def spread_for_write(df: DataFrame, parts: list[str], counts: dict[tuple, int], parallelism: int,
                     rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Repartition rows for a partitioned write from per-partition row counts.

    Many small partitions are spread over up to ``parallelism`` tasks, so
    their files are created in parallel; a partition larger than
    ``rows_per_task``, or than an even share of the batch, is salted over several
    tasks, as many as its rows need, so a hot partition never lands in one writer
    while others wait.  Files per partition stay at most its salt count.
    """
    if not parts or not counts:
        return df
    rows_per_task = min(rows_per_task, max(ROWS_TO_SPLIT, -(-sum(counts.values()) // parallelism)))
    salts = {k: max(1, -(-n // rows_per_task)) for k, n in counts.items()}
    big = {k: v for k, v in salts.items() if v > 1}
    tasks = max(1, min(parallelism, len(salts)), -(-sum(counts.values()) // rows_per_task))
    if not big:
        return df.repartition(tasks, *[F.col(p) for p in parts])
    # Partition values joined into one text key ("\x00" stands for null).
    key = F.concat_ws("\x01", *[F.coalesce(F.col(p).cast("string"), F.lit("\x00")) for p in parts])
    pairs = []
    for values, n in big.items():
        text = "\x01".join("\x00" if v is None else str(v) for v in values)
        pairs += [F.lit(text), F.lit(n)]
    per_partition = F.coalesce(F.element_at(F.create_map(*pairs), key), F.lit(1))
    identity = [c for c in (KEY, *MESSAGE, POS) if c in df.columns] or [c for c in df.columns if c not in parts]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in identity]), per_partition)
    return df.repartition(tasks, *[F.col(p) for p in parts], salt)


def _after(mark: list[int]) -> Column:
    """True for log rows that arrived after a [batch, commit] mark; earlier batch folders are skipped."""
    batch, commit = mark
    return (F.col(BATCH) >= F.lit(batch)) & ((F.col(BATCH) > F.lit(batch)) | (F.col(COMMIT) > F.lit(commit)))


class SchemaConflict(ValueError):
    """Column names that cannot be stored side by side."""


@dataclass(frozen=True)
class TableOptions:
    """How a table is laid out and how a batch is applied to it."""

    partition_by: tuple[str, ...] = ("year_month",)
    write_mode: str = "insert"          # "insert" appends; "upsert" merges by key
    conflict: str = EVENT_TIME          # EVENT_TIME or LAST_WRITE, for upserts
    key_scope: str = "partition"        # "partition": key unique per partition; "global": table-wide
    table_type: str = "cow"             # "cow" copy-on-write or "mor" merge-on-read
    buckets: int | None = None          # hash the key into this many bucket folders
    compact_every: int = 20             # merge-on-read commits between compactions
    inline_compaction: bool = True      # compact during writes, or leave it to compact()
    keep_commits: int | None = None     # after a compaction, drop history that older commits need
    ord_type: str = "string"            # type the ordering value is compared as
    fixed_schema: T.StructType | None = field(default=None, compare=False)  # typed value columns

    def __post_init__(self):
        if self.write_mode not in ("insert", "upsert"):
            raise ValueError(f"unknown write mode {self.write_mode!r}")
        if self.conflict not in (EVENT_TIME, LAST_WRITE):
            raise ValueError(f"unknown conflict rule {self.conflict!r}")
        if self.key_scope not in ("partition", "global"):
            raise ValueError(f"unknown key scope {self.key_scope!r}")
        if self.table_type not in ("cow", "mor"):
            raise ValueError(f"unknown table type {self.table_type!r}")
        if self.buckets is not None and self.buckets < 1:
            raise ValueError("buckets must be positive")


@dataclass
class TableMeta:
    columns: list[str] = field(default_factory=list)
    stream_id: str | None = None
    last_batch: int = -1
    commits: int = 0
    # Commits in the order they arrived, as [batch, commit, first]: an arrival slot
    # can return in a later batch; only its first arrival counts as a commit.
    pending_commits: list[list[int]] = field(default_factory=list)
    slots: list[int] = field(default_factory=list)  # commits counted so far, where they aren't batch ids
    compacted_through: list[int] | None = None      # [batch, commit]
    compactions: int = 0
    readable_from: int | None = None                # the oldest commit that retention kept
    highest: list[list] = field(default_factory=list)  # appended so far, as [topic, partition, highest offset]

    @property
    def n_pending(self) -> int:
        return sum(first for _, _, first in self.pending_commits)

    @classmethod
    def from_doc(cls, doc):
        return cls(**doc) if doc else cls()

    def to_doc(self):
        return dict(self.__dict__)


class KeyedTable:
    """One target table; see the module docstring for layout and modes."""

    def __init__(self, spark: SparkSession, path: str, options: TableOptions):
        self.spark = spark
        self.path = path.rstrip("/")
        self.options = options
        self.fs = FileSystem(spark, self.path)

    # ----------------------------------------------------------------- layout
    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def meta_path(self) -> str:
        return f"{self.path}/_lf_meta.json"

    def _staging(self, name: str) -> str:
        return f"{self.path}/_lf_staging/{name}"

    @property
    def physical_partitions(self) -> list[str]:
        parts = list(self.options.partition_by)
        if self.options.buckets:
            parts.append(BUCKET)
        return parts

    @property
    def id_columns(self) -> list[str]:
        if self.options.key_scope == "global":
            return [KEY]
        return [KEY, *self.options.partition_by]

    @property
    def order_columns(self) -> list[str]:
        if self.options.write_mode == "upsert" and self.options.conflict == LAST_WRITE:
            return [COMMIT, ORD, *SEQ]
        return [ORD, COMMIT, *SEQ]

    def meta(self) -> TableMeta:
        return TableMeta.from_doc(self.fs.read_json(self.meta_path))

    def _save_meta(self, meta: TableMeta) -> None:
        self.fs.write_json(self.meta_path, meta.to_doc())

    def schema(self, columns: list[str] | None = None, with_batch: bool = False) -> T.StructType:
        parts = set(self.options.partition_by)
        if self.options.fixed_schema is not None:
            fields = [f for f in self.options.fixed_schema.fields if f.name not in parts]
        else:
            cols = self.meta().columns if columns is None else columns
            fields = [T.StructField(c, T.StringType()) for c in cols if c not in parts]
        types = dict(BOOKKEEPING_TYPES, **{ORD: ORD_TYPES[self.options.ord_type]})
        fields += [T.StructField(c, types[c]) for c in BOOKKEEPING]
        fields += [T.StructField(c, T.StringType()) for c in self.options.partition_by]
        if self.options.buckets:
            fields.append(T.StructField(BUCKET, T.IntegerType()))
        if with_batch:
            fields.append(T.StructField(BATCH, T.LongType()))
        return T.StructType(fields)

    # ------------------------------------------------------------------ reads
    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not self.fs.exists(path) or not (self.fs.list_dirs(path) or self.fs.list_files(path)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def read_base(self, columns: list[str] | None = None) -> DataFrame:
        with_batch = self.options.write_mode == "insert"
        return self._read(self.data_path, self.schema(columns, with_batch=with_batch))

    def _read_partitions(self, touched: list[tuple]) -> DataFrame | None:
        """Appended rows of the given partitions, or None if there are none; other folders are not even listed."""
        names = ("/".join(partition_dir_name(p, v) for p, v in zip(self.physical_partitions, t)) for t in touched)
        found = [path for path in (f"{self.data_path}/{name}" for name in names) if self.fs.exists(path)]
        if not found:
            return None
        return self.spark.read.schema(self.schema(with_batch=True)).option("basePath", self.data_path).parquet(*found)

    def read_log(self, columns: list[str] | None = None) -> DataFrame:
        return self._read(self.log_path, self.schema(columns, with_batch=True))

    def pending_log(self, meta: TableMeta | None = None) -> DataFrame:
        meta = meta or self.meta()
        log = self.read_log(meta.columns)
        return log if meta.compacted_through is None else log.where(_after(meta.compacted_through))

    def snapshot(self, as_of_commit: int | None = None) -> DataFrame:
        """The table's current rows (merge-on-read: base merged with pending log).

        ``as_of_commit`` reads a merge-on-read table as it stood after that
        commit, from its change log; the commit must still be retained.
        """
        meta = self.meta()
        if self.options.table_type == "cow" or self.options.write_mode == "insert":
            return self._as_sent(self.read_base(meta.columns))
        if as_of_commit is not None:
            if meta.readable_from is not None and as_of_commit < meta.readable_from:
                raise ValueError(f"{self.path}: commit {as_of_commit} is no longer kept; the oldest is {meta.readable_from}")
            log = self.read_log(meta.columns).where(F.col(COMMIT) <= F.lit(as_of_commit)).drop(BATCH)
            return self._as_sent(keep_latest(log, self.id_columns, self.order_columns))
        base = self.read_base(meta.columns)
        pending = self.pending_log(meta).drop(BATCH)
        return self._as_sent(self._merged_view(base, pending))

    def changes(self, after: int | None = None) -> DataFrame:
        """Rows that the commits after the given one (or all) inserted or replaced, with ``change`` and the commit.

        Read from a merge-on-read table's change log.  The last row of an id is its
        current one.  Commits whose history was cleaned away can't be told apart.
        """
        meta = self.meta()
        if meta.readable_from is not None and (after is None or after < meta.readable_from):
            raise ValueError(f"{self.path}: changes can be read from commit {meta.readable_from} on")
        found = change_feed(self.read_log(meta.columns).drop(BATCH), self.id_columns, self.order_columns, COMMIT)
        return self._as_sent(found if after is None else found.where(F.col(COMMIT) > F.lit(after)))

    def _as_sent(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns({p: text_of_folder(F.col(p)) for p in self.options.partition_by})

    def _merged_view(self, base: DataFrame, pending: DataFrame) -> DataFrame:
        """Base merged with pending changes, shuffling only what they touch.

        Base partitions (or, unpartitioned, base keys) without pending
        changes pass through untouched; only the rest is merged by key.
        """
        parts = self.physical_partitions
        if parts:
            touched = self._touched_partitions(pending)
            if not touched:
                return base
            hit = self._partition_filter(touched)
            merged = keep_latest(base.where(hit).unionByName(pending), self.id_columns, self.order_columns)
            return base.where(~hit).unionByName(merged)
        keys = pending.select(KEY).distinct()
        rest = base.join(keys, KEY, "left_anti")
        merged = keep_latest(base.join(keys, KEY, "left_semi").unionByName(pending),
                             self.id_columns, self.order_columns)
        return rest.unionByName(merged)

    # ----------------------------------------------------------------- writes
    def to_stored(self, changes: DataFrame, columns: list[str]) -> DataFrame:
        """Changes (``record_key, row, ord, commit, msg_*, pos, op`` and the
        partition columns) in the stored layout with the given source columns.
        ``msg_topic`` may be left out where all messages come from one topic."""
        parts = set(self.options.partition_by)
        if self.options.fixed_schema is not None:
            values = [F.col(f"`{f.name}`") for f in self.options.fixed_schema.fields if f.name not in parts]
        else:
            values = [F.col("row")[c].alias(c) for c in columns if c not in parts]
        out = changes.select(
            *values,
            F.col("record_key").alias(KEY),
            F.col("ord").cast(self.options.ord_type).alias(ORD),
            F.col("commit").cast("bigint").alias(COMMIT),
            F.col("msg_ts").alias(TS),
            F.col("msg_partition").alias(PART),
            F.col("msg_offset").alias(OFF),
            F.col("pos").cast("int").alias(POS),
            F.col("op").alias(OP),
            (F.coalesce("msg_topic", F.lit("")) if "msg_topic" in changes.columns else F.lit("")).alias(TOPIC),
            *(folder_text(F.col(p).cast("string")).alias(p) for p in self.options.partition_by),
        )
        if self.options.buckets:
            out = out.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(KEY)), F.lit(self.options.buckets)).cast("int"))
        return out

    def check_columns(self, columns: list[str]) -> None:
        """Refuse names that differ only in case, or that collide with ours."""
        seen: dict[str, str] = {}
        for name in [*columns, *RESERVED, *self.options.partition_by]:
            folded = name.lower()
            if folded in seen and seen[folded] != name:
                raise SchemaConflict(f"{self.path}: columns {seen[folded]!r} and {name!r} differ only in case")
            if name in RESERVED and name in columns:
                raise SchemaConflict(f"{self.path}: source column {name!r} is reserved")
            if name in columns and name in self.options.partition_by and self.options.fixed_schema is None:
                raise SchemaConflict(f"{self.path}: source column {name!r} has the partition column's name")
            seen[folded] = name

    def _not_stored(self, rows: DataFrame, meta: TableMeta, batch_id: int) -> DataFrame:
        """Rows of messages that no earlier batch has stored; moves the highest offsets in ``meta`` on.

        A message can be delivered again in a later batch.  Offsets grow, so only
        messages up to the highest stored offset of their topic partition are
        looked up: usually none.  They land in the same table partitions as
        before, so only those are read.
        """
        highest = {(t, p): o for t, p, o in meta.highest}
        spans = rows.groupBy(TOPIC, PART).agg(F.min(OFF), F.max(OFF)).collect()
        again = [(t, p, highest[t, p]) for t, p, low, _ in spans if low <= highest.get((t, p), -1)]
        highest |= {(t, p): max(top, highest.get((t, p), top)) for t, p, _, top in spans}
        meta.highest = [[*k, o] for k, o in sorted(highest.items())]
        if not again:
            return rows
        marks = self.spark.createDataFrame(again, f"{TOPIC} string, {PART} int, _lf_mark bigint")
        marked = rows.join(F.broadcast(marks), [TOPIC, PART], "left")  # one row per topic partition
        old = F.coalesce(F.col(OFF) <= F.col("_lf_mark"), F.lit(False))
        repeated = marked.where(old)
        if self.physical_partitions:
            stored = self._read_partitions(self._touched_partitions(repeated))
            if stored is None:
                return rows
        else:
            stored = self.read_base()
        stored = stored.where(F.col(BATCH) != F.lit(batch_id))
        new = repeated.join(stored.select(*MESSAGE, POS), [*MESSAGE, POS], "left_anti")
        return marked.where(~old).unionByName(new).drop("_lf_mark")

    def write(self, changes: DataFrame, batch_id: int, columns: list[str],
              stream_id: str | None = None, commits: list[int] | None = None,
              partition_counts: dict[tuple, int] | None = None) -> bool:
        """Apply one batch.  Returns False when the batch was already applied.

        ``columns`` are the source column names this batch carries (the
        stored schema widens to include them); ``commits`` are the batch's
        distinct commit values, in order, for merge-on-read bookkeeping;
        ``partition_counts``, when the caller has them, are the batch's row
        counts per value of ``partition_by`` (saves a pass over the batch).
        """
        meta = self.meta()
        if meta.stream_id and stream_id and meta.stream_id != stream_id:
            raise RuntimeError(f"{self.path} belongs to stream {meta.stream_id}, not {stream_id}")
        stage = self._staging(f"b{batch_id}")
        if batch_id <= meta.last_batch:
            if self.fs.exists(stage):
                self.fs.delete(stage)
            return False
        widened = meta.columns + sorted(set(columns) - set(meta.columns))
        self.check_columns(widened)
        stored = self.to_stored(changes, widened)
        mode, kind = self.options.write_mode, self.options.table_type
        if partition_counts is not None:
            partition_counts = {tuple(v + "\x01" if isinstance(v, str) and not v.strip("\x01") else v for v in k): n
                                for k, n in partition_counts.items()}
        known = partition_counts if partition_counts is not None and not self.options.buckets else None
        if mode == "insert":
            stored = self._not_stored(stored, meta, batch_id)
            counts = None if known is None else {(*k, batch_id): n for k, n in known.items()}
            self._write_partitions(stored.withColumn(BATCH, F.lit(batch_id).cast("bigint")),
                                   self.data_path, [*self.physical_partitions, BATCH], counts)
        elif kind == "cow":
            scoped = known if self.options.key_scope == "partition" else None
            self._merge_into_base(stored, widened, stage, scoped)
        else:
            counts = None if partition_counts is None else {(batch_id,): sum(partition_counts.values())}
            self._write_partitions(stored.withColumn(BATCH, F.lit(batch_id).cast("bigint")), self.log_path,
                                   [BATCH], counts)
        meta.columns = widened
        meta.stream_id = meta.stream_id or stream_id
        meta.last_batch = batch_id
        if mode == "upsert" and kind == "mor":
            counted = set(meta.slots)
            arrived = sorted(set(commits if commits is not None else [batch_id]))
            new = [c for c in arrived if c not in counted]
            meta.slots = sorted(counted | {c for c in new if c != batch_id})
            meta.commits += len(new)
            meta.pending_commits = meta.pending_commits + [[batch_id, c, int(c in new)] for c in arrived]
            self._save_meta(meta)
            if self.options.inline_compaction and self.compact() and self.options.keep_commits:
                self.retain(self.options.keep_commits)
        else:
            meta.commits += len(set(commits)) if commits is not None else 1
            self._save_meta(meta)
        if self.fs.exists(stage):
            self.fs.delete(stage)
        return True

    def _parallelism(self) -> int:
        return max(1, self.spark.sparkContext.defaultParallelism)

    def _write_partitions(self, df: DataFrame, path: str, partition_by: list[str],
                          counts: dict[tuple, int] | None = None) -> None:
        """Dynamic-overwrite the given partitions, spread by their row counts."""
        if counts is None:
            counts = {tuple(r[:-1]): r[-1] for r in df.groupBy(*partition_by).count().collect()}
        (spread_for_write(df, partition_by, counts, self._parallelism())
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by).parquet(path))

    # ------------------------------------------------- copy-on-write publish
    def _touched_partitions(self, incoming: DataFrame) -> list[tuple]:
        """Partition values the batch rewrites (a small list: one per partition).

        Under a table-wide key this includes the partitions that currently
        hold incoming keys; that lookup reads only the key and partition
        columns, and only the buckets of incoming keys when the table is
        bucketed.
        """
        return list(self._touched_counts(incoming))

    def _touched_counts(self, incoming: DataFrame) -> dict[tuple, int]:
        """Touched partitions with the number of incoming rows for each (0 for holders)."""
        parts = self.physical_partitions
        if not parts:
            return {}
        counts = {tuple(r[:-1]): r[-1] for r in incoming.groupBy(*parts).count().collect()}
        if self.options.key_scope == "global" and self.fs.exists(self.data_path):
            base = self.read_base().select(KEY, *parts)
            if self.options.buckets:
                buckets = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
                base = base.where(F.col(BUCKET).isin(buckets))
            keys = incoming.select(KEY).distinct()
            holders = base.join(keys, KEY, "left_semi").select(*parts).distinct().collect()
            for r in holders:
                counts.setdefault(tuple(r), 0)
        return counts

    def _partition_filter(self, touched: list[tuple]) -> Column:
        """True for rows in the given partitions; never null (null values match too)."""
        parts = self.physical_partitions
        return F.coalesce(self._among(parts, touched), F.lit(False))

    def _among(self, parts: list[str], touched: list[tuple]) -> Column:
        """One list of values per value of the columns before it, so that many partitions stay a flat condition."""
        values: dict = {}
        for t in touched:
            values.setdefault(t[0], []).append(t[1:])
        if len(parts) == 1:
            found = F.col(parts[0]).isin([v for v in values if v is not None])
            return found | F.col(parts[0]).isNull() if None in values else found
        terms = [(F.col(parts[0]).isNull() if v is None else F.col(parts[0]) == F.lit(v)) & self._among(parts[1:], rest)
                 for v, rest in values.items()]
        while len(terms) > 1:  # pair by pair, so that the condition stays shallow
            terms = [a | b for a, b in zip(terms[::2], terms[1::2])] + terms[len(terms) - len(terms) % 2 :]
        return terms[0] if terms else F.lit(False)

    def _merge_into_base(self, incoming: DataFrame, columns: list[str], stage: str,
                         counts: dict[tuple, int] | None = None) -> None:
        marker = f"{stage}/_lf_publish.json"
        plan = self.fs.read_json(marker)
        if plan is None:
            parts = self.physical_partitions
            if counts is None:
                counts = self._touched_counts(incoming) if parts else {}
            touched = list(counts)
            if self.fs.exists(self.data_path):
                stored = self.read_base(columns)
                if parts:
                    stored = stored.where(self._partition_filter(touched)) if touched else stored.limit(0)
                    counts = dict(counts)  # writers are spread by all rows they write, not by the new ones only
                    for r in stored.groupBy(*parts).count().collect():
                        counts[tuple(r[:-1])] = counts.get(tuple(r[:-1]), 0) + r[-1]
                incoming = stored.unionByName(incoming, allowMissingColumns=True)
            merged = keep_latest(incoming, self.id_columns, self.order_columns)
            if parts:
                merged = spread_for_write(merged, parts, counts, self._parallelism())
                merged.write.mode("overwrite").partitionBy(*parts).parquet(f"{stage}/data")
                written = set(self._leaf_dirs(f"{stage}/data", len(parts)))
                wanted = {"/".join(partition_dir_name(p, v) for p, v in zip(parts, t)) for t in touched}
                plan = {"publish": sorted(written), "drop": sorted(wanted - written), "whole": False}
            else:
                merged.write.mode("overwrite").parquet(f"{stage}/data")
                plan = {"publish": [], "drop": [], "whole": True}
            self.fs.write_json(marker, plan)
        self._publish(stage, plan)

    def _leaf_dirs(self, root: str, depth: int, prefix: str = "") -> list[str]:
        out = []
        for d in self.fs.list_dirs(f"{root}/{prefix}" if prefix else root):
            if "=" not in d:
                continue
            rel = f"{prefix}/{d}" if prefix else d
            out.extend([rel] if depth == 1 else self._leaf_dirs(root, depth - 1, rel))
        return out

    def _publish(self, stage: str, plan: dict) -> None:
        if plan["whole"]:
            staged = f"{stage}/data"
            if self.fs.exists(staged):
                if self.fs.exists(self.data_path):
                    self.fs.delete(self.data_path)
                self.fs.rename(staged, self.data_path)
            return
        for rel in plan["publish"]:
            staged, target = f"{stage}/data/{rel}", f"{self.data_path}/{rel}"
            if self.fs.exists(staged):
                if self.fs.exists(target):
                    self.fs.delete(target)
                self.fs.rename(staged, target)
        for rel in plan["drop"]:
            target = f"{self.data_path}/{rel}"
            if self.fs.exists(target):
                self.fs.delete(target)

    # ------------------------------------------------------------ maintenance
    def compact(self, force: bool = False) -> int:
        """Fold pending log commits into the base, ``compact_every`` at a time.

        Only partitions with pending changes are rewritten; log rows stay
        (retention removes them).  ``force`` folds every pending commit.
        Returns the number of compactions run.
        """
        meta = self.meta()
        every = self.options.compact_every
        pending, blocks = meta.pending_commits, meta.n_pending // every
        if force and pending:
            taken, blocks = len(pending), -(-max(1, meta.n_pending) // every)
        elif blocks:
            firsts = [i for i, (_, _, first) in enumerate(pending) if first]
            taken = firsts[blocks * every - 1] + 1
        else:
            return 0
        mark = pending[taken - 1][:2]
        todo = self.pending_log(meta).where(~_after(mark)).drop(BATCH)
        name = f"c{mark[0]}-{mark[1]}"
        self._merge_into_base(todo, meta.columns, self._staging(name))
        meta.compacted_through = mark
        meta.compactions += blocks
        meta.pending_commits = pending[taken:]
        self._save_meta(meta)
        stage = self._staging(name)
        if self.fs.exists(stage):
            self.fs.delete(stage)
        return blocks

    def retain(self, keep: int = 2) -> None:
        """Drop change-log versions not needed to read the last ``keep`` commits.

        Rows not yet compacted into the base are never removed.
        """
        from lakefeed.operators.merge import recent_commit_floor, retain_history

        meta = self.meta()
        if meta.compacted_through is None:
            return
        log = self.read_log(meta.columns)
        pending = _after(meta.compacted_through)
        done = log.where(~pending)
        batches = [r[0] for r in done.select(BATCH).distinct().collect()]
        if not batches:
            return
        oldest = recent_commit_floor(log, COMMIT, keep)
        kept = retain_history(done, self.id_columns, self.order_columns, COMMIT, keep)
        still_pending = log.where(pending & F.col(BATCH).isin(batches))
        stage = self._staging("retain")
        kept.unionByName(still_pending).write.mode("overwrite").partitionBy(BATCH).parquet(f"{stage}/log")
        meta.readable_from = oldest
        self._save_meta(meta)
        for b in batches:
            rel = partition_dir_name(BATCH, b)
            staged, target = f"{stage}/log/{rel}", f"{self.log_path}/{rel}"
            if self.fs.exists(target):
                self.fs.delete(target)
            if self.fs.exists(staged):  # else nothing of the batch is needed any more
                self.fs.rename(staged, target)
        self.fs.delete(stage)


def row_map(table_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``row``: the stored source columns as a map, null values left out."""
    if not columns:
        return table_rows.withColumn("row", F.create_map().cast("map<string,string>"))
    pairs = []
    for c in columns:
        pairs += [F.lit(c), F.col(f"`{c}`")]
    return table_rows.withColumn("row", F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull()))
