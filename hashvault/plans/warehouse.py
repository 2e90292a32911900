"""The warehouse job: full refresh, incremental run, resume and replay.

A :class:`Warehouse` ties landing tables, a :class:`TableStore` and the date
spine together.  Every run rereads all landing rows (loads are replayable):

* ``full_refresh`` rebuilds the 25 raw-vault tables, the spine, the PIT, the
  dimension and the fact, recording each finished table so a stopped build
  resumes where it stopped;
* ``incremental_run`` appends what hubs, links and satellites lack, extends
  the PIT, merges new and closing dimension versions on ``customer_sk`` and
  merges new facts on ``order_sk``.  The PIT, dimension and fact each record
  the versions of the tables they were made from, so a run that stopped before
  them is completed by the next one, whether or not anything lands meanwhile.

The joined rows of the stages are stored for the length of one run, because many
models read them; the raw-vault tables are independent of each other and
are written from a small thread pool so their jobs overlap on the cluster.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.operators.common import pick_per_key
from hashvault.operators.marts import fact, scd2, versions_on_spine
from hashvault.operators.staging import StageSpec, cut_down, stage
from hashvault.operators.temporal import (
    DateSpine, pit, pit_additions, pit_changes, pit_incremental, pit_runs, resolve, run_days,
)
from hashvault.plans.models import RAW_VAULT_MODELS, build_model, model_columns
from hashvault.plans.stages import (
    CUSTOMER_COLUMNS, INVENTORY_STAGE, LINE_COLUMNS, ORDERS_STAGE, order_deliveries, raw_inventory, raw_orders,
    v_stg_transactions,
)
from hashvault.sources.landing import Landing
from hashvault.sources.tables import TableStore

# Daily snapshots from 1992-01-01 up to, not including, 1998-12-31.
DEFAULT_SPINE = DateSpine("1992-01-01", "1998-12-31", 1)

BUSINESS_MODELS: tuple[str, ...] = ("as_of_date", "pit_customer", "dim_customer", "fct_orders")
ALL_MODELS: tuple[str, ...] = (*RAW_VAULT_MODELS, *BUSINESS_MODELS)

CUSTOMER_ATTRS = ("customer_name", "customer_address", "customer_phone", "customer_accbal",
                  "customer_mktsegment", "customer_comment")
FACT_COLUMNS = {
    "order_date": "orderdate",
    "order_status": "orderstatus",
    "order_priority": "orderpriority",
    "total_price": "totalprice",
    "clerk": "clerk",
    "ship_priority": "shippriority",
    "order_comment": "order_comment",
}
CUSTOMER_SAT = "sat_order_customer_details"
# Stored tables that each mart is made from.
MART_INPUTS = {
    "pit_customer": ("hub_customer", CUSTOMER_SAT),
    "dim_customer": (CUSTOMER_SAT,),
    "fct_orders": ("sat_order_order_details", "link_customer_order", "dim_customer"),
}


class _Stages:
    """What the raw-vault models of one run read.

    The joined rows of a stage are stored once if several models read them, with the columns that these need and without
    hashes: a hash is longer than what it is made of and hardly compresses, so each model adds its own as it reads.
    Models that need no line column read order deliveries instead of order lines, and customers are joined only if a
    model needs their columns: loaders reduce to one row per key and day, so how often a row repeats makes no difference.
    """

    def __init__(self, landing: Landing, store: TableStore, models: Iterable[str]):
        self.landing, self.store = landing, store
        self.folder = f"{store.root}/_stages-{uuid.uuid4().hex}"
        self.stored = False
        self.readers: dict[str, int] = {}
        self.columns: dict[str, set[str]] = {}
        for model in models:
            for rows, _, columns in self._reads(model).values():
                self.readers[rows] = self.readers.get(rows, 0) + 1
                self.columns.setdefault(rows, set()).update(columns)
        if "inventory" in self.readers:
            self.columns.setdefault("lines", set()).update({"partkey", "supplierkey", "load_date"})
        self._frames: dict[str, DataFrame] = {}
        self._locks = {rows: threading.Lock() for rows in self.columns}

    @staticmethod
    def _reads(model: str) -> dict[str, tuple[str, StageSpec, set[str]]]:
        """Per stage of a model: which rows it reads, what is added to them, and their columns."""
        out = {}
        for name, wanted in model_columns(model).items():
            if name == "transactions":
                continue
            spec, columns = cut_down(ORDERS_STAGE if name == "orders" else INVENTORY_STAGE, wanted)
            rows = name if name == "inventory" else "lines" if columns & set(LINE_COLUMNS) else "deliveries"
            out[name] = rows, spec, columns
        return out

    def of(self, model: str) -> dict[str, DataFrame]:
        """The stages that a model reads, with the columns that it needs."""
        out = {name: stage(self._rows(rows).select(*sorted(columns)), spec)
               for name, (rows, spec, columns) in self._reads(model).items()}
        return out or {"transactions": v_stg_transactions(self.landing)}

    def _rows(self, name: str) -> DataFrame:
        # One lock for each: readers of rows that are ready never wait for others being built.
        with self._locks[name]:
            if name not in self._frames:
                if name == "inventory":
                    # The ordered pairs come from the lines if these are stored for other models.
                    stored = self.readers.get("lines", 0) > 1
                    lines = self._rows("lines") if stored else raw_orders(self.landing, customers=False)
                    df = raw_inventory(self.landing, lines, distinct_orders=True)
                else:
                    customers = not self.columns[name].isdisjoint(CUSTOMER_COLUMNS)
                    df = (raw_orders if name == "lines" else order_deliveries)(self.landing, customers)
                df = df.select(*sorted(self.columns[name]))
                if self.readers[name] > 1:
                    self.stored = True
                    df.write.option("compression", "zstd").parquet(f"{self.folder}/{name}")
                    df = self.landing.spark.read.parquet(f"{self.folder}/{name}")
                self._frames[name] = df
            return self._frames[name]

    def release(self) -> None:
        """Delete the rows that this run stored."""
        if self.stored:
            self.store.fs.delete(self.folder)
        self.stored, self._frames = False, {}


class Warehouse:
    """One warehouse: its landing input, its stored tables and its spine."""

    def __init__(
        self,
        spark: SparkSession,
        landing: Landing,
        store: TableStore,
        spine: DateSpine = DEFAULT_SPINE,
        run_time: dt.datetime | None = None,
        parallelism: int = 8,
        dim_route: str = "spine",
    ):
        if dim_route not in ("spine", "pit"):
            raise ValueError("dim_route is 'spine' or 'pit'")
        self.spark = spark
        self.landing = landing
        self.store = store
        self.spine = spine
        self.run_time = run_time or dt.datetime.now()
        self.parallelism = parallelism
        self.dim_route = dim_route
        self._stages: _Stages | None = None

    # -- stages ---------------------------------------------------------
    def updated_at(self) -> Column:
        return F.lit(self.run_time).cast("timestamp")

    def stages(self, models: Iterable[str]) -> _Stages:
        """What these models read of all landing rows, each part built on first use in this run."""
        if self._stages is None:
            self._stages = _Stages(self.landing, self.store, models)
        return self._stages

    def release(self) -> None:
        if self._stages is not None:
            self._stages.release()
            self._stages = None

    def read(self, name: str) -> DataFrame | None:
        return self.store.read(name)

    # -- business vault and marts ---------------------------------------
    def spine_df(self) -> DataFrame:
        return self.spine.to_df(self.spark)

    def pit_rows(self, hub_customer: DataFrame, sat: DataFrame) -> DataFrame:
        return pit(hub_customer, "customer_pk", self.spine, {CUSTOMER_SAT: sat})

    def dim_snapshots(self, sat: DataFrame, pit_rows: DataFrame | None = None,
                      after: dt.date | None = None) -> DataFrame:
        """(customer, day, hashdiff, attributes) rows that feed the dimension.

        With ``after`` only days later than it appear; on the spine route the
        version active on the first such day is carried in as that day's row.
        """
        cols = ["customer_hashdiff", *CUSTOMER_ATTRS]
        if self.dim_route == "pit":
            days = pit_rows if after is None else pit_rows.filter(F.col("as_of_date") > F.lit(after))
            return resolve(pit_changes(days), sat, "customer_pk", f"{CUSTOMER_SAT}_ldts", cols)
        placed = versions_on_spine(sat, "customer_pk", self.spine, cols)
        if after is None:
            return placed
        first_day = _first_spine_day_after(self.spine, after)
        if first_day is None:
            return placed.limit(0)
        d1 = F.lit(first_day)
        carried = pick_per_key(placed.filter(F.col("as_of_date") <= d1), ["customer_pk"],
                               [("as_of_date", True)]).withColumn("as_of_date", d1)
        return carried.unionByName(placed.filter(F.col("as_of_date") > d1))

    def dim_full(self, sat: DataFrame, pit_rows: DataFrame | None = None) -> DataFrame:
        return scd2(self.dim_snapshots(sat, pit_rows), "customer_pk", "as_of_date", "customer_hashdiff",
                    list(CUSTOMER_ATTRS), updated_at=self.updated_at())

    def dim_increment(self, existing: DataFrame, sat: DataFrame, pit_rows: DataFrame | None = None) -> DataFrame:
        """New versions and closing rows to merge into a stored dimension."""
        mark = existing.agg(F.max("valid_from").alias("m")).first()["m"]
        if mark is None:
            return self.dim_full(sat, pit_rows)
        snaps = self.dim_snapshots(sat, pit_rows, after=mark)
        current = existing.filter(F.col("is_current")).select("customer_pk", "valid_from")
        # The stored current version's fingerprint: the satellite version active on its start day.
        active = (
            current.join(sat.select("customer_pk", "load_date", "customer_hashdiff"), "customer_pk")
            .filter(F.col("load_date") <= F.col("valid_from"))
        )
        seeds = pick_per_key(active, ["customer_pk"], [("load_date", True)]).select(
            "customer_pk", "customer_hashdiff")
        return scd2(snaps, "customer_pk", "as_of_date", "customer_hashdiff", list(CUSTOMER_ATTRS),
                    updated_at=self.updated_at(), existing=existing, existing_hashdiff=seeds)

    def fact_rows(self, sat: DataFrame, link: DataFrame, dim: DataFrame, high_water=None) -> DataFrame:
        return fact(sat, link, dim, "order_pk", "customer_pk", "customer_sk", FACT_COLUMNS, "order_sk",
                    updated_at=self.updated_at(), high_water=high_water)

    # -- runs -----------------------------------------------------------
    def _parallel(self, names: Iterable[str], work: Callable[[str], None]) -> None:
        names = list(names)
        if self.parallelism <= 1 or len(names) <= 1:
            for n in names:
                work(n)
            return
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            for f in [pool.submit(work, n) for n in names]:
                f.result()

    def _build_id(self, resume: bool) -> str:
        current = self.store.read_marker("build")
        if resume and current and not self.store.read_marker(f"complete-{current}"):
            return current
        build = uuid.uuid4().hex
        self.store.write_marker("build", build)
        return build

    def _done(self, build: str, name: str) -> bool:
        return self.store.read_marker(f"done-{build}-{name}") is not None

    def _mark(self, build: str, name: str) -> None:
        self.store.write_marker(f"done-{build}-{name}", self.run_time.isoformat())

    def _replace(self, name: str, rows: DataFrame) -> None:
        """First write of a table creates it; a rebuild writes a new generation."""
        if self.store.exists(name):
            self.store.overwrite(name, rows)
        else:
            self.store.append(name, rows)

    def full_refresh(self, resume: bool = False, stop_after_raw_vault: bool = False,
                     models: Iterable[str] | None = None) -> None:
        """Rebuild every table from all landing rows, in dependency order.

        Each table becomes visible only when completely written, and is recorded
        as finished; ``resume=True`` continues an unfinished build and skips
        what it already finished.  ``stop_after_raw_vault`` ends the build after
        the raw vault, as a stop between layers would.  ``models`` limits the
        build to the named tables (raw-vault inputs of a named business table
        must be among them or already stored).
        """
        wanted = set(ALL_MODELS if models is None else models)
        unknown = wanted - set(ALL_MODELS)
        if unknown:
            raise KeyError(f"unknown models: {sorted(unknown)}")
        build = self._build_id(resume)
        try:
            todo = [n for n in RAW_VAULT_MODELS if n in wanted and not self._done(build, n)]
            if todo:
                st = self.stages(todo)

                def load(name: str) -> None:
                    self._replace(name, build_model(name, st.of(name)))
                    self._mark(build, name)

                self._parallel(todo, load)
            self.release()
            if stop_after_raw_vault:
                return

            def business(name: str) -> None:
                if name == "as_of_date":
                    rows = self.spine_df()
                elif name == "pit_customer":
                    rows = self.pit_rows(self.read("hub_customer"), self.read(CUSTOMER_SAT))
                else:
                    rows = self.dim_full(self.read(CUSTOMER_SAT), self.read("pit_customer"))
                if name == "dim_customer":
                    self.store.merge(name, rows, "customer_sk", into_empty=True)
                else:
                    self._replace(name, rows)
                if name != "as_of_date":
                    self._record_inputs(name)
                self._mark(build, name)

            # The dimension reads the PIT only on the PIT route; otherwise the three are independent.
            first = ["as_of_date", "pit_customer"] + (["dim_customer"] if self.dim_route == "spine" else [])
            self._parallel([n for n in first if n in wanted and not self._done(build, n)], business)
            if self.dim_route == "pit" and "dim_customer" in wanted and not self._done(build, "dim_customer"):
                business("dim_customer")
            if "fct_orders" in wanted and not self._done(build, "fct_orders"):
                rows = self.fact_rows(self.read("sat_order_order_details"), self.read("link_customer_order"),
                                      self.read("dim_customer"))
                self.store.merge("fct_orders", rows, "order_sk", unique_source=False, into_empty=True)
                self._record_inputs("fct_orders")
                self._mark(build, "fct_orders")
            self.store.write_marker(f"complete-{build}", self.run_time.isoformat())
        finally:
            self.release()

    def incremental_run(self, models: Iterable[str] | None = None, stop_after_raw_vault: bool = False) -> None:
        """Bring stored tables up to date with all landing rows by appends and merges.

        ``models`` limits the run to the named tables; a table not stored yet is
        built in full.  A PIT, dimension or fact is worked on if its inputs have
        changed since it was last finished, in this run or in one that stopped
        on the way (``stop_after_raw_vault`` ends a run at such a point).
        """
        wanted = set(ALL_MODELS if models is None else models)
        try:
            raw = [n for n in RAW_VAULT_MODELS if n in wanted]
            st = self.stages(raw)

            def load(name: str) -> None:
                existing = self.read(name)
                self.store.append(name, build_model(name, st.of(name), existing), skip_empty=True)

            self._parallel(raw, load)
            self.release()
            if stop_after_raw_vault:
                return
            days = self.read("as_of_date")
            gained = self.spine if days is None else self.spine.after(days.agg(F.max("as_of_date")).first()[0])
            if "as_of_date" in wanted and (days is None or gained.size):
                self.store.append("as_of_date", gained.to_df(self.spark))
            for name, refresh in (("pit_customer", self._extend_pit), ("dim_customer", self._merge_dim),
                                  ("fct_orders", self._merge_fact)):
                inputs = self._inputs_of(name)
                if name in wanted and (not self.store.exists(name) or self._taken_in(name) != inputs):
                    refresh()
                    self._record_inputs(name, inputs)
        finally:
            self.release()

    # -- what each mart has taken in -------------------------------------
    def _inputs_of(self, mart: str) -> dict[str, str | None]:
        """Present versions of the stored tables that a mart is made from, and the spine's last day."""
        inputs = {n: self.store.version(n) for n in MART_INPUTS[mart]}
        if mart == "dim_customer" and self.dim_route == "pit":
            inputs["pit_customer"] = self.store.version("pit_customer")
        return inputs if mart == "fct_orders" else inputs | {"spine": str(self.spine.last)}

    def _taken_in(self, mart: str) -> dict[str, str | None]:
        return json.loads(self.store.read_marker(f"inputs-{mart}") or "{}")

    def _record_inputs(self, mart: str, inputs: dict[str, str | None] | None = None) -> None:
        self.store.write_marker(f"inputs-{mart}", json.dumps(inputs or self._inputs_of(mart)))

    def _extend_pit(self) -> None:
        """Append what the PIT lacks; it is rewritten only if stored days have to change."""
        stored, hub, sat = self.read("pit_customer"), self.read("hub_customer"), self.read(CUSTOMER_SAT)
        if stored is None:
            self.store.append("pit_customer", self.pit_rows(hub, sat))
            return
        taken = self._taken_in("pit_customer").get(CUSTOMER_SAT)
        late = self.store.read_since(CUSTOMER_SAT, taken) if taken else None
        last_day = stored.agg(F.max("as_of_date")).first()[0]
        late = (sat if late is None else late).filter(F.col("load_date") <= F.lit(last_day))
        args = hub, "customer_pk", self.spine, {CUSTOMER_SAT: sat}
        if late.isEmpty():
            self.store.append("pit_customer", pit_additions(stored, *args))
        else:
            self.store.overwrite("pit_customer", pit_incremental(stored, *args, changed_keys=late))

    def _merge_dim(self) -> None:
        dim, sat = self.read("dim_customer"), self.read(CUSTOMER_SAT)
        if dim is None:
            self.store.append("dim_customer", self.dim_full(sat, self.read("pit_customer")))
            return
        rows = self.dim_increment(dim, sat, self.read("pit_customer"))
        self.store.merge("dim_customer", rows, "customer_sk", update_columns=["valid_to", "is_current", "updated_at"])

    def _merge_fact(self) -> None:
        fct = self.read("fct_orders")
        mark = None if fct is None else fct.agg(F.max("load_date").alias("m")).first()["m"]
        rows = self.fact_rows(self.read("sat_order_order_details"), self.read("link_customer_order"),
                              self.read("dim_customer"), high_water=mark)
        if fct is None:
            self.store.append("fct_orders", rows)
        else:
            # One order may link to several customers, so the fact is replaced per order key.
            self.store.merge("fct_orders", rows, "order_sk", unique_source=False)

    def load_in_sequence(self, dates: Iterable[dt.date], models: Iterable[str] | None = None) -> None:
        """One incremental run per load date in order, resuming after the last finished day.

        The landing rows of each step are those up to its date (the first step
        is a full build); the last finished date is recorded after each step, so
        a stopped sequence resumes at the next unfinished day.
        """
        done = self.store.read_marker("sequence-last-day")
        last = dt.date.fromisoformat(done) if done else None
        full_landing = self.landing
        chosen = None if models is None else list(models)
        try:
            for d in sorted(dates):
                if last is not None and d <= last:
                    continue
                self.landing = full_landing.up_to(d)
                self._stages = None
                if last is None:
                    self.full_refresh(models=chosen)
                else:
                    self.incremental_run(models=chosen)
                self.store.write_marker("sequence-last-day", d.isoformat())
                last = d
        finally:
            self.landing = full_landing


def _first_spine_day_after(spine: DateSpine, day: dt.date) -> dt.date | None:
    if spine.size == 0:
        return None
    offset = (day - spine.start).days
    idx = 0 if offset < 0 else offset // spine.step_days + 1
    if idx >= spine.size:
        return None
    return spine.start + dt.timedelta(days=idx * spine.step_days)


def row_changes(before: DataFrame, after: DataFrame, ignore: Iterable[str] = ("updated_at",),
                day: str | None = None) -> DataFrame:
    """One row: how many rows ``after`` lacks, has in addition, and has; rows repeat as often as they do.

    Rows meet by a 128-bit hash of their values, so that a shuffle carries no texts.  For a PIT, ``day`` names the
    column of its days: rows are then compared by the runs of days that they form.
    """
    columns = [c for c in before.columns if c not in {*ignore, day}]
    values = [*columns, *(F.col(c).isNull() for c in columns)]
    same = [F.xxhash64(F.lit(seed), *values).alias(f"hash_{seed}") for seed in (1, 2)]
    sides = []
    for rows, sign in ((before, -1), (after, 1)):
        rows = rows.select(*columns, *([day] if day else []))
        rows = pit_runs(rows, day) if day else rows
        sides.append(rows.select(*same, F.lit(sign).alias("sign"), *(["days"] if day else [])))
    grouped = sides[0].union(sides[1]).groupBy("hash_1", "hash_2")
    if day:
        of = [F.max(F.when(F.col("sign") == sign, F.col("days"))) for sign in (-1, 1)]
        runs = grouped.agg(of[0].alias("old"), of[1].alias("new"))
        days = {c: F.when(F.col(c).isNull(), F.array().cast("array<date>")).otherwise(run_days(c)) for c in ("old", "new")}
        same_run = F.col("old").eqNullSafe(F.col("new"))
        changes = {"rows_removed": F.when(same_run, 0).otherwise(F.size(F.array_except(days["old"], days["new"]))),
                   "rows_added": F.when(same_run, 0).otherwise(F.size(F.array_except(days["new"], days["old"]))),
                   "rows_after": F.coalesce("new.n", F.lit(0))}
    else:
        runs = grouped.agg(F.sum("sign").alias("more"), F.count_if(F.col("sign") == 1).alias("n"))
        changes = {"rows_removed": F.greatest(-F.col("more"), F.lit(0)), "rows_added": F.greatest("more", F.lit(0)),
                   "rows_after": F.col("n")}
    return runs.agg(*(F.coalesce(F.sum(x), F.lit(0)).cast("long").alias(c) for c, x in changes.items()))


def changed_rows(before: DataFrame, after: DataFrame, ignore: Iterable[str] = ("updated_at",)) -> tuple[int, int]:
    """(rows added, rows removed) between two versions of a table, as bags, ignoring some columns."""
    found = row_changes(before, after, ignore).first()
    return found["rows_added"], found["rows_removed"]
