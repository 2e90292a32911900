"""Stored tables on a shared file system: overwrite, append, merge and delete.

Parquet has no MERGE or DELETE, and a table cannot be overwritten while a
lazy plan still reads it.  Each table therefore lives in *generations*:

    <root>/<table>/g000001/b000001/part-*.parquet
                          /b000002/...            <- appends
                  /g000002/b000001/...            <- overwrite, merge or delete

A batch directory counts only once Spark's job commit has left its
``_SUCCESS`` marker, and a generation only once its ``_COMMITTED`` marker is
written after its first batch.  A stopped job therefore never leaves a
partial table visible, and rereading an old generation stays valid while the
next one is written.  One writer per table is assumed.

The store root must be on storage every executor sees.  :func:`shared_root`
reads it from the session's ``spark.checkpoint.dir``; only a local-mode session
without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GEN = re.compile(r"^g(\d{6})$")
_BATCH = re.compile(r"^b(\d{6})$")


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    When neither is set, a local-mode session gets one temporary folder per
    application (which also becomes its checkpoint folder); any other session
    must set ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="hashvault-")
        sc.setCheckpointDir(_LOCAL_ROOTS[app] + "/checkpoints")
    return _LOCAL_ROOTS[app]


def new_store_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one warehouse or job run."""
    return f"{shared_root(spark)}/hashvault/{label}-{uuid.uuid4().hex[:12]}"


class _FS:
    """Minimal file-system calls through Hadoop, so any shared store URI works."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self.path(p))]

    def touch(self, p: str, text: str = "") -> None:
        out = self._fs.create(self.path(p), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def delete(self, p: str) -> None:
        """Remove a folder; only for folders that the caller made in the same run."""
        self._fs.delete(self.path(p), True)

    def read_text(self, p: str) -> str | None:
        if not self.exists(p):
            return None
        stream = self._fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


class TableStore:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = _FS(spark, self.root)

    # -- layout ---------------------------------------------------------
    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _generations(self, name: str) -> list[int]:
        base = self._table(name)
        gens = []
        for child in self.fs.children(base):
            m = _GEN.match(child)
            if m and self.fs.exists(f"{base}/{child}/_COMMITTED"):
                gens.append(int(m.group(1)))
        return sorted(gens)

    def _batches(self, name: str, gen: int) -> list[str]:
        gdir = f"{self._table(name)}/g{gen:06d}"
        out = []
        for child in sorted(self.fs.children(gdir)):
            if _BATCH.match(child) and self.fs.exists(f"{gdir}/{child}/_SUCCESS"):
                out.append(f"{gdir}/{child}")
        return out

    def exists(self, name: str) -> bool:
        return bool(self._generations(name))

    def tables(self) -> list[str]:
        return sorted(c for c in self.fs.children(self.root) if not c.startswith("_") and self.exists(c))

    # -- reads ----------------------------------------------------------
    def read(self, name: str) -> DataFrame | None:
        """The current generation of a table, or None if it was never written."""
        gens = self._generations(name)
        if not gens:
            return None
        return self.spark.read.parquet(*self._batches(name, gens[-1]))

    def read_last_batch(self, name: str) -> DataFrame | None:
        """Only the newest batch of the current generation: the rows of the last append."""
        gens = self._generations(name)
        if not gens:
            return None
        paths = self._batches(name, gens[-1])
        return self.spark.read.parquet(paths[-1])

    def version(self, name: str) -> str | None:
        """What identifies the table's present rows: its generation and last batch."""
        gens = self._generations(name)
        return self._batches(name, gens[-1])[-1].removeprefix(self._table(name) + "/") if gens else None

    def read_since(self, name: str, version: str) -> DataFrame | None:
        """The rows appended after that version; None if the table was replaced meanwhile."""
        gen, batch = version.split("/")
        gens = self._generations(name)
        if not gens or f"g{gens[-1]:06d}" != gen:
            return None
        paths = [p for p in self._batches(name, gens[-1]) if p.rsplit("/", 1)[1] > batch]
        return self.spark.read.parquet(*paths) if paths else self.read(name).limit(0)

    # -- writes ---------------------------------------------------------
    def _write_batch(self, df: DataFrame, path: str, partition_by: Sequence[str] | None, counts: bool = True) -> None:
        writer = df.write.mode("errorifexists").option("compression", "zstd").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", str(counts).lower())
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def overwrite(self, name: str, df: DataFrame, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Replace a table by a new generation; readers switch once it is committed."""
        gens = self._generations(name)
        nxt = (gens[-1] + 1) if gens else 1
        gdir = f"{self._table(name)}/g{nxt:06d}"
        # A generation left uncommitted by a stopped run is never read; take a fresh number past it.
        while self.fs.exists(gdir):
            nxt += 1
            gdir = f"{self._table(name)}/g{nxt:06d}"
        self._write_batch(df, f"{gdir}/b000001", partition_by)
        self.fs.touch(f"{gdir}/_COMMITTED")
        return self.read(name)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] | None = None,
               skip_empty: bool = False) -> DataFrame:
        """Add rows as a new batch of the current generation (a first append creates the table).

        All batches are read in one scan, so they get the columns and types of the first.  With ``skip_empty`` a batch
        that turns out to have no rows doesn't count, and the table keeps its version; the rows are computed once.
        """
        gens = self._generations(name)
        if not gens:
            return self.overwrite(name, df, partition_by)
        stored = self.read_last_batch(name).schema
        if set(stored.names) != set(df.columns):
            raise ValueError(f"{name} has the columns {stored.names}, not {df.columns}")
        df = df.select(*(F.col(f.name).cast(f.dataType) for f in stored))
        gdir = f"{self._table(name)}/g{gens[-1]:06d}"
        used = [int(_BATCH.match(c).group(1)) for c in self.fs.children(gdir) if _BATCH.match(c)]
        nxt = max(used) + 1
        path = f"{gdir}/b{nxt:06d}"
        self._write_batch(df, path, partition_by, counts=not skip_empty)
        if skip_empty and not self.spark.read.schema(df.schema).parquet(path).isEmpty():
            self.fs.touch(f"{path}/_SUCCESS")
        return self.read(name)

    def merge(self, name: str, source: DataFrame, key: Sequence[str] | str, update_columns: Sequence[str] | None = None,
              unique_source: bool = True, into_empty: bool = False) -> DataFrame:
        """Upsert ``source``, which is computed once, on ``key``; see :func:`merge_frames`.

        ``into_empty`` starts from an empty table, as a rebuild does.
        """
        target = None if into_empty else self.read(name)
        source = source.persist()
        try:
            if target is not None:
                return self.overwrite(name, merge_frames(target, source, key, update_columns, unique_source))
            if unique_source:
                validate_merge_source(source, key)
            return self.overwrite(name, source)
        finally:
            source.unpersist()

    def delete_where(self, name: str, cond: Column) -> DataFrame:
        """Drop the rows where ``cond`` is true; rows where it is NULL stay."""
        target = self.read(name)
        if target is None:
            raise ValueError(f"no table {name}")
        return self.overwrite(name, target.filter(~cond.eqNullSafe(F.lit(True))))

    # -- small run records ----------------------------------------------
    def write_marker(self, name: str, text: str) -> None:
        self.fs.touch(f"{self.root}/_markers/{name}", text)

    def read_marker(self, name: str) -> str | None:
        return self.fs.read_text(f"{self.root}/_markers/{name}")


def view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model without storing it: a session view that SQL can query by name."""
    df.createOrReplaceTempView(name)
    return df


def validate_merge_source(source: DataFrame, key: Sequence[str] | str) -> None:
    """Refuse a merge source with a NULL or repeated key, before anything is written."""
    keys = [key] if isinstance(key, str) else list(key)
    null_cond = F.lit(False)
    for k in keys:
        null_cond = null_cond | F.col(k).isNull()
    bad = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(null_cond).alias("_null")).filter(
        (F.col("_n") > 1) | F.col("_null")
    )
    if bad.limit(1).count() > 0:
        raise ValueError(f"merge source must be unique and non-null on {keys}")


def merge_frames(target: DataFrame, source: DataFrame, key: Sequence[str] | str,
                 update_columns: Sequence[str] | None = None, unique_source: bool = True) -> DataFrame:
    """The table after an upsert.

    Without ``update_columns`` a matched target row is replaced whole and new
    keys are inserted.  With them, a matched row takes only those columns from
    the source (a NULL in the source included) and keeps the rest.  A source
    must be unique and non-NULL on the key unless ``unique_source=False``, which
    replaces every stored row of a key by all source rows of that key (whole-row
    replacement only).
    """
    keys = [key] if isinstance(key, str) else list(key)
    if unique_source:
        validate_merge_source(source, keys)
    elif update_columns is not None:
        raise ValueError("a merge of chosen columns needs a source unique on the key")
    if update_columns is None:
        return target.join(source.select(*keys), keys, "left_anti").unionByName(source.select(*target.columns))
    t = target.withColumn("_in_t", F.lit(True))
    s = source.select(*[F.col(c).alias(c if c in keys else f"_s_{c}") for c in source.columns]).withColumn(
        "_in_s", F.lit(True))
    j = t.join(s, keys, "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
            continue
        src = F.col(f"_s_{c}") if f"_s_{c}" in s.columns else F.lit(None)
        matched = F.col("_in_t").isNotNull() & F.col("_in_s").isNotNull()
        only_s = F.col("_in_t").isNull()
        if c in update_columns:
            expr = F.when(matched | only_s, src).otherwise(F.col(c))
        else:
            expr = F.when(only_s, src).otherwise(F.col(c))
        out.append(expr.alias(c))
    return j.select(*out)
