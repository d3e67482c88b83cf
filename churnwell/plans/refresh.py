"""A warehouse that lasts: each load adds newly landed extracts and continues from the load before.

Eleven tables lie under one folder, each cut into ``load_id`` partitions: the landing
table and the five staging tables grow by one partition a load, the five star tables are
rebuilt into a new one.  The ``loads`` table says which partitions count.  A load writes all
its partitions, checks the keys, and only then adds its rows to ``loads`` as one file, so
readers see all eleven tables change together.  A load that fails leaves no trace in them.
One load may run at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell import schemas as S
from churnwell.plans.clean import latest_snapshot
from churnwell.plans.warehouse import (
    DEFAULT_LOAD_TIME, LOAD_ORDER, STAR_KEYS, Staging, new_load_id, star_frames, star_report,
)
from churnwell.session import work_dir
from churnwell.sources.tables import in_tasks, read_table, telco_raw

GROWING = ["telco_raw", *LOAD_ORDER]
TABLES = [*GROWING, *STAR_KEYS]
# The newest row of each subscriber, kept so that a load need not read older extracts again.
NEWEST = "newest_rows"
LOADS_SCHEMA = ("load int, load_id string, landed_before timestamp, table_name string, "
                "rows_before bigint, rows_after bigint")
DEFAULT_CUTOFFS = (dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), None)


@dataclass
class Warehouse:
    """The tables under ``root``; catalog views named ``<prefix><table>`` always show the last finished load."""

    spark: SparkSession
    root: str
    prefix: str = "warehouse_"

    @classmethod
    def create(cls, spark: SparkSession, root: str, customer: DataFrame, contract_type: DataFrame,
               payment_method: DataFrame) -> "Warehouse":
        """A new warehouse that starts from the given staging tables; its other tables are empty."""
        house = cls(spark, root)
        st = Staging.start(spark, f"{root}/given", customer, contract_type, payment_method)
        house._write(NEWEST, st.load_id, spark.createDataFrame([], S.RAW_SCHEMA))
        house._write("telco_raw", st.load_id, spark.createDataFrame([], S.RAW_SCHEMA))
        counts = dict.fromkeys(TABLES, 0)
        for name in LOAD_ORDER:
            counts[name] = house._write(name, st.load_id, st.table(name)).count()
        for name, rows in star_frames(st).items():
            house._write(name, st.load_id, rows.where("false"))
        house._publish(0, st.load_id, None, dict.fromkeys(TABLES, 0), counts)
        house.create_views()
        return house

    def loads(self) -> DataFrame:
        """Every finished load: one row per table with its rows before and after (load 0: the given tables)."""
        return self.spark.read.schema(LOADS_SCHEMA).parquet(f"{self.root}/loads")

    def table(self, name: str) -> DataFrame:
        """A table as of the last finished load."""
        return self.spark.sql(self._select(name))

    def create_views(self) -> None:
        """Name the eleven tables in the session's catalog; the names never need to change."""
        for name in TABLES:
            self.spark.sql(f"create or replace view {self.prefix}{name} as {self._select(name)}")

    def refresh(self, landing: DataFrame, before: dt.datetime | None = None,
                load_time: dt.datetime = DEFAULT_LOAD_TIME) -> None:
        """One load: take the rows of ``landing`` that landed since the load before it, up to ``before``.

        Without ``before`` it takes all that has landed so far.  New subscribers, lookup values,
        profiles and contracts get their rows; those staged earlier keep theirs, with their keys.
        Raises ValueError, and changes no table, when a key repeats or has no parent.
        """
        past = self.loads().collect()  # eleven rows for each load
        last = max(past, key=lambda r: r["load"])
        counts = {r["table_name"]: r["rows_after"] for r in past if r["load"] == last["load"]}
        if before is None:
            newest = landing.agg(F.max("load_dttm")).first()[0]
            before = newest + dt.timedelta(microseconds=1) if newest else last["landed_before"]
        st = Staging(self.spark, self.root, load_id=new_load_id(), visible=sorted({r["load_id"] for r in past}))
        fresh = landing.where(F.col("load_dttm") < F.lit(before))
        if last["landed_before"] is not None:
            fresh = fresh.where(F.col("load_dttm") >= F.lit(last["landed_before"]))
            before = max(before, last["landed_before"], key=lambda t: t.timestamp())
        fresh = in_tasks(self._write("telco_raw", st.load_id, fresh.select(*S.RAW_COLUMNS)),
                         f"{self.root}/telco_raw/load_id={st.load_id}", ["row_id"])
        # The newest of old and new rows is the newest of all that ever landed.
        snapshot = latest_snapshot(self.table(NEWEST).unionByName(fresh))
        snapshot = self._write(NEWEST, st.load_id, snapshot.select(*S.RAW_COLUMNS))
        done = {r.table: r.rows_after for r in st.load_all(latest_snapshot(snapshot), load_time)}
        st.verify(added_only=last["load"] > 0)
        star = {name: self._write(name, st.load_id, rows) for name, rows in star_frames(st, load_time).items()}
        report = star_report(self.spark, star).collect()
        bad = [r.asDict() for r in report if r["key_duplicates"] or r["orphans"]]
        if bad:
            raise ValueError(f"star keys violated: {bad}")
        done |= {r["table_name"]: r["rows"] for r in report} | {"telco_raw": counts["telco_raw"] + fresh.count()}
        self._publish(last["load"] + 1, st.load_id, before, counts, done)

    def _select(self, name: str) -> str:
        loads = f"parquet.`{self.root}/loads`"
        counted = (f"load_id in (select load_id from {loads})" if name in GROWING
                   else f"load_id = (select max_by(load_id, load) from {loads})")
        return f"select * except (load_id) from parquet.`{self.root}/{name}` where {counted}"

    def _write(self, name: str, load_id: str, rows: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}/load_id={load_id}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _publish(self, load: int, load_id: str, before: dt.datetime | None, old: dict[str, int], new: dict[str, int]) -> None:
        rows = [(load, load_id, before, name, old[name], new[name]) for name in TABLES]
        self.spark.createDataFrame(rows, LOADS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")


def refresh_warehouse(spark: SparkSession, data_dir: str, root: str,
                      cutoffs: Sequence[dt.datetime | None] = DEFAULT_CUTOFFS) -> Warehouse:
    """A new warehouse at ``root`` after one load per cut-off time, in order."""
    house = Warehouse.create(spark, root, *[read_table(spark, data_dir, n)
                                            for n in ("staging_customer", "contract_type", "payment_method")])
    for before in cutoffs:
        house.refresh(telco_raw(spark, data_dir), before)
    return house


def refresh_warehouse_query(spark: SparkSession, d: str) -> DataFrame:
    """Rows of each table before and after each load."""
    house = refresh_warehouse(spark, d, work_dir(spark, "warehouse"))
    return house.loads().where("load > 0").select("load", "table_name", "rows_before", "rows_after")
