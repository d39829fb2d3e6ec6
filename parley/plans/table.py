"""The date-partitioned chat table, kept as Parquet through the session catalog.

Partitions are days (``chat_date``), so every maintenance step works on whole
day folders and every reader with a date predicate prunes to the days it needs:

* create the database and table when absent, and leave an existing one alone;
* append batches, optionally adding the batch's new columns first;
* overwrite rows and schema (used for the flattened message table);
* delete one day or a range of days, files included, also for tables with an
  explicit location;
* replace chosen (app, day) slices: each touched day is rebuilt from its kept
  rows plus the new rows, staged once in the checkpoint folder and swapped in
  with a dynamic partition overwrite, so reruns give the same table;
* compact crowded days into few well-sized files.

Writes are rebalanced on ``chat_date``: adaptive execution gives each day its
own tasks and splits a heavy day into several, so files stay near the advisory
size however skewed the days are.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.functions.runclock import date_literal
from parley.plans.scratch import new_scratch_path, remove_own_path
from parley.schemas import PARTITION_COLUMN, PROVENANCE, STORED_CHAT

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Table property that names the staged copy of a replacement under way.
_PENDING = "parley.pending_replacement"


def _sql_day(day: dt.date | None) -> str:
    return "NULL" if day is None else f"DATE'{day.isoformat()}'"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@contextmanager
def _overwrite_mode(df: DataFrame, mode: str):
    """Set the partition overwrite mode for writing ``df``.

    ``insertInto`` reads the mode from the session that runs the write, which
    is the DataFrame's own session (a micro-batch of a stream runs in a clone
    of its parent session), so the setting goes there and is restored after.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    conf = df.sparkSession.conf
    old = conf.get(key, None)
    conf.set(key, mode)
    try:
        yield
    finally:
        if old is None:
            conf.unset(key)
        else:
            conf.set(key, old)


def read_location(spark: SparkSession, location: str, schema: T.StructType = STORED_CHAT) -> DataFrame:
    """Read a chat table from its folder alone, as a new session that knows only the path would."""
    return spark.read.schema(schema).parquet(location)


class ChatTable:
    """A partitioned Parquet chat table known to the catalog by a qualified name.

    A table of chats also keeps which request stored each row (``PROVENANCE``);
    :meth:`read` leaves that out unless asked for it.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        schema: T.StructType = STORED_CHAT,
        partition_column: str | None = PARTITION_COLUMN,
        app_column: str = "appId",
    ):
        if "." not in name:
            raise ValueError("use a qualified table name, database.table")
        self.spark = spark
        self.name = name
        self.database = name.split(".", 1)[0]
        self.location = location
        self.schema = schema
        self.partition_column = partition_column
        self.app_column = app_column
        if schema == STORED_CHAT:
            # Files of chats tell which visitors they can't hold. Table options would lose the column's capital.
            spark.conf.set("parquet.bloom.filter.enabled#visitorId", "true")
            spark.conf.set("parquet.bloom.filter.adaptive.enabled", "true")

    # ---- catalog -------------------------------------------------------------------

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> bool:
        """Create the database and table when absent; True when created now.

        An existing table whose last replacement was interrupted is completed first.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        if self.exists():
            self.finish_replacement()
            return False
        columns = T.StructType(self.schema.fields + PROVENANCE.fields) if self.schema == STORED_CHAT else self.schema
        parts = f" PARTITIONED BY (`{self.partition_column}`)" if self.partition_column else ""
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_ddl(columns)}) USING parquet{parts}{where}"
        )
        return True

    def attach(self) -> None:
        """Register an existing table folder under this name, e.g. in a new session."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        if not self.exists():
            self.spark.sql(f"CREATE TABLE {self.name} USING parquet LOCATION '{self.location}'")
        if self.partition_column:
            self.spark.catalog.recoverPartitions(self.name)

    def drop(self) -> None:
        """Drop the table if it exists, files included; a table with its own location keeps them."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def is_external(self) -> bool:
        return self.spark.catalog.getTable(self.name).tableType == "EXTERNAL"

    def columns(self) -> list[str]:
        return self.spark.table(self.name).columns

    def read(self, provenance: bool = False) -> DataFrame:
        """The stored rows; with ``provenance`` also which request stored each."""
        self.spark.catalog.refreshTable(self.name)
        rows = self.spark.table(self.name)
        return rows if provenance else rows.drop(*PROVENANCE.names)

    def add_provenance(self) -> None:
        """Give a table of chats that lacks them the columns that tell a row's request."""
        present = set(self.columns())
        self._add_columns([f for f in PROVENANCE.fields if f.name not in present])

    def _stored_for(self, rows: DataFrame):
        """The app whose requests may replace a row: the one asked for, else the row's own."""
        own = rows[self.app_column]
        return F.coalesce(rows["request_app_id"], own) if "request_app_id" in rows.columns else own

    def stored_days(self) -> list[dt.date]:
        """Dated partitions the catalog knows; metadata only, no data is read."""
        if not self.partition_column:
            return []
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        days = []
        for row in rows:
            value = row[0].split("=", 1)[1]
            if value != _NULL_PARTITION:
                days.append(dt.date.fromisoformat(value))
        return sorted(days)

    # ---- writes --------------------------------------------------------------------

    def _aligned(self, df: DataFrame) -> DataFrame:
        cols = self.columns()
        present = set(df.columns)
        types = {f.name: f.dataType for f in self.spark.table(self.name).schema.fields}
        return df.select(
            *[F.col(c) if c in present else F.lit(None).cast(types[c]).alias(c) for c in cols]
        )

    def _balanced(self, df: DataFrame, by_day: bool = False) -> DataFrame:
        """Even tasks for a write; a day's chats of one visitor stand together.

        Rows read from a table of the same days (``by_day``) stay in the tasks that read
        them: each holds whole files, so a day gets no more files than it had.
        """
        if not self.partition_column:
            return df if by_day else df.hint("rebalance")
        even = df if by_day else df.hint("rebalance", self.partition_column)
        return even.sortWithinPartitions(self.partition_column, "visitorId") if self.schema == STORED_CHAT else even

    def _missing_columns(self, df: DataFrame) -> list[T.StructField]:
        current = set(self.columns())
        return [f for f in df.schema.fields if f.name not in current]

    def _add_columns(self, fields: list[T.StructField]) -> None:
        if fields:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({_ddl(T.StructType(fields))})")
            self.spark.catalog.refreshTable(self.name)

    def append(self, df: DataFrame, merge_schema: bool = False, by_day: bool = False) -> None:
        """Append rows as they are, with no deduplication.

        With ``merge_schema`` the batch's extra columns are first added to the
        table; existing rows read NULL in them. Without it they are an error, so
        that no column is lost unseen. Columns the batch lacks are written as NULL.
        Rows that come from a table of the same days (``by_day``) need no shuffle.
        """
        self.finish_replacement()
        extra = self._missing_columns(df)
        if extra and not merge_schema:
            raise ValueError(f"{self.name} has no columns {[f.name for f in extra]}; use merge_schema to add them")
        self._add_columns(extra)
        self._balanced(self._aligned(df), by_day).write.insertInto(self.name)

    def save(self, df: DataFrame, mode: str = "append") -> None:
        """Create the table when absent; else append or overwrite it.

        Either way the table gains the batch's new columns and keeps its own.
        """
        if mode not in ("append", "overwrite"):
            raise ValueError("mode must be 'append' or 'overwrite'")
        if self.create() or mode == "append":
            self.append(df, merge_schema=True)
            return
        self._add_columns(self._missing_columns(df))
        rows = self._balanced(self._aligned(df))
        with _overwrite_mode(rows, "static"):
            rows.write.insertInto(self.name, overwrite=True)

    def overwrite_with_schema(self, df: DataFrame) -> None:
        """Replace rows and schema: the table becomes exactly ``df``."""
        writer = self._balanced(df).write.mode("overwrite").format("parquet")
        if self.partition_column and self.partition_column in df.columns:
            writer = writer.partitionBy(self.partition_column)
        if self.location:
            writer = writer.option("path", self.location)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        writer.saveAsTable(self.name)
        self.schema = df.schema

    # ---- deletes -------------------------------------------------------------------

    def _empty_data_view(self) -> str:
        data_fields = [f for f in self.spark.table(self.name).schema.fields if f.name != self.partition_column]
        view = f"parley_empty_{abs(hash(self.name))}"
        self.spark.createDataFrame([], T.StructType(data_fields)).createOrReplaceTempView(view)
        return view

    def _clear_day_files(self, days: Iterable[dt.date]) -> None:
        """Remove day folders through an empty static-partition overwrite.

        Spark deletes the partition's files, also under an explicit location,
        and writes nothing back.
        """
        view = self._empty_data_view()
        with _overwrite_mode(self.spark.table(self.name), "static"):
            for day in days:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {self.name} "
                    f"PARTITION (`{self.partition_column}` = {_sql_day(day)}) SELECT * FROM {view}"
                )
        self.spark.catalog.dropTempView(view)

    def delete_days(self, days: list[dt.date]) -> None:
        """Remove whole days, files included.

        One statement takes all the days out of the table at once, and for a
        managed table removes their files. A table with its own location keeps
        the files of dropped days, so their folders are then cleared as well.
        """
        if not days:
            return
        self.finish_replacement()
        specs = ", ".join(f"PARTITION (`{self.partition_column}` = {_sql_day(d)})" for d in days)
        drop = f"ALTER TABLE {self.name} DROP IF EXISTS {specs}"
        self.spark.sql(drop)
        if self.is_external():
            self._clear_day_files(days)
            self.spark.sql(drop)
        self.spark.catalog.refreshTable(self.name)

    def delete_day(self, day: dt.date) -> None:
        """Remove one day's chats, files included."""
        self.delete_days([day])

    def delete_range(self, first: dt.date, last: dt.date) -> list[dt.date]:
        """Remove every stored day from ``first`` to ``last`` inclusive; undated chats stay."""
        days = [d for d in self.stored_days() if first <= d <= last]
        self.delete_days(days)
        return days

    # ---- replacing (app, day) slices ----------------------------------------------

    def replace_app_days(self, rows: DataFrame, slices: DataFrame, days: list[dt.date]) -> None:
        """Make the stored rows of each (app, day) slice equal the given rows.

        ``rows`` hold the new chats in the stored columns, each dated inside
        its slice; ``slices`` has columns ``app_id`` and ``request_day``;
        a slice without an ``app_id`` covers every app of its day;
        ``days`` lists the slices' days. Other apps' rows on those days are
        kept, other days are untouched. Each day is rebuilt in a staged copy
        and swapped in whole, so running it again gives the same table. Days
        the table does not hold yet need no rebuild: their rows are written
        straight in.
        """
        if not days:
            return
        self.finish_replacement()
        stored = set(self.stored_days())
        held = [d for d in days if d in stored]
        if not held:
            self._write_days(self._aligned(rows), days, stored)
            return
        whole = slices.where(F.col("app_id").isNull() & F.col("request_day").isin([date_literal(d) for d in held]))
        whole_days = {r[0] for r in whole.select("request_day").distinct().collect()}
        partial = [date_literal(d) for d in held if d not in whole_days]
        if not partial:
            self._write_days(self._aligned(rows), days, stored)
            return
        existing = self.read(provenance=True).where(F.col(self.partition_column).isin(partial))
        existing = existing.withColumn("_app", self._stored_for(existing))
        same_slice = (existing["_app"] == slices["app_id"]) & (existing[self.partition_column] == slices["request_day"])
        # Reading only the app and day columns tells whether any stored row
        # survives; when none does (a rerun, or a load of every app), the days
        # are overwritten with the new rows without reading the old ones.
        survivors = existing.select("_app", self.partition_column).join(slices, same_slice, "left_anti")
        if survivors.isEmpty():
            self._write_days(self._aligned(rows), days, stored)
            return
        kept = existing.join(slices, same_slice, "left_anti")
        content = kept.select(*self.columns()).unionByName(self._aligned(rows))
        self._swap_in_days(content, days, stored)

    def _write_days(self, content: DataFrame, days: list[dt.date], stored: set) -> None:
        """Overwrite ``days`` with ``content``, which does not read this table."""
        seen = Observation(f"written_days_{uuid.uuid4().hex}")
        observed = self._balanced(content).observe(seen, F.collect_set(self.partition_column).alias("days"))
        with _overwrite_mode(observed, "dynamic"):
            observed.write.insertInto(self.name, overwrite=True)
        filled = set(seen.get["days"] or [])
        self.delete_days([d for d in days if d not in filled and d in stored])
        self.spark.catalog.refreshTable(self.name)

    def overwrite_days(self, content: DataFrame, days: list[dt.date]) -> None:
        """Make ``days`` hold exactly ``content``, which must not read this table."""
        self.create()
        self._write_days(self._aligned(content), days, set(self.stored_days()))

    @contextmanager
    def _replacing_from(self, stage: str):
        """Note the staged copy in the table until the days it replaces are whole.

        Spark removes a day's old files before it moves the new ones in, so for a
        moment the copy may be the only one.
        """
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_PENDING}' = '{stage}')")
        yield
        self.spark.sql(f"ALTER TABLE {self.name} UNSET TBLPROPERTIES IF EXISTS ('{_PENDING}')")
        remove_own_path(self.spark, stage)

    def finish_replacement(self) -> bool:
        """Complete a replacement that was interrupted; True when there was one.

        Its staged copy is written over the days it holds. The copy came from an
        earlier run and stays in the scratch space. Every write to the table calls
        this first, so that the copy is never older than the table.
        """
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").where(F.col("key") == _PENDING).collect()
        if not properties:
            return False
        staged = self.spark.read.schema(self.spark.table(self.name).schema).parquet(properties[0]["value"])
        with _overwrite_mode(staged, "dynamic"):
            self._balanced(staged.select(*self.columns())).write.insertInto(self.name, overwrite=True)
        self.spark.sql(f"ALTER TABLE {self.name} UNSET TBLPROPERTIES IF EXISTS ('{_PENDING}')")
        self.spark.catalog.refreshTable(self.name)
        return True

    def _swap_in_days(self, content: DataFrame, days: list[dt.date], stored: set | None = None, by_day: bool = False) -> None:
        """Stage the new content of ``days`` once, overwrite those days with it, clear the emptied ones.

        The staged copy cuts the lineage to the table being overwritten; the
        days that received rows are observed while staging, at no extra pass.
        """
        stored = set(self.stored_days()) if stored is None else stored
        stage = new_scratch_path(self.spark, "day-rebuild")
        seen = Observation(f"staged_days_{uuid.uuid4().hex}")
        day = F.col(self.partition_column)
        staging = self._balanced(content, by_day).observe(
            seen, F.collect_set(day).alias("days"), F.count_if(day.isNull()).alias("undated")
        )
        staging.write.partitionBy(self.partition_column).parquet(stage)
        filled = set(seen.get["days"] or []) | ({None} if seen.get["undated"] else set())
        with self._replacing_from(stage):
            if filled:
                staged = self.spark.read.schema(self.spark.table(self.name).schema).parquet(stage)
                with _overwrite_mode(staged, "dynamic"):
                    staged.select(*self.columns()).write.insertInto(self.name, overwrite=True)
        self.delete_days([d for d in days if d not in filled and d in stored])
        self.spark.catalog.refreshTable(self.name)

    def replace_days(self, content: DataFrame, days: list[dt.date | None], by_day: bool = False) -> None:
        """Make stored ``days`` (None: the undated chats) hold exactly ``content``, which may read this table.

        Content that comes from a table of the same days alone (``by_day``) needs no shuffle.
        """
        self._swap_in_days(content, days, set(days), by_day)

    def rebuild_days_from(self, source: DataFrame, days: list[dt.date]) -> None:
        """Make the given days hold exactly ``source``'s rows for them.

        ``source`` must not read this table. Days it leaves empty are cleared.
        """
        if not days:
            return
        self.create()
        wanted = [date_literal(d) for d in days]
        self._swap_in_days(self._aligned(source.where(F.col(self.partition_column).isin(wanted))), days)

    # ---- compaction ----------------------------------------------------------------

    def files_per_day(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Files and bytes of each day partition (optionally of a day range), from file metadata.

        Only partition values and file metadata are read, never column data,
        and each task reduces its rows to one per file before the shuffle.
        """
        rows = self.read()
        if first is not None:
            rows = rows.where(F.col(self.partition_column) >= date_literal(first))
        if last is not None:
            rows = rows.where(F.col(self.partition_column) <= date_literal(last))
        meta = rows.select(self.partition_column, "_metadata.file_path", "_metadata.file_size")
        files = meta.distinct()
        return files.groupBy(self.partition_column).agg(
            F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")
        )

    def compact(
        self,
        target_file_bytes: int = 128 * 1024 * 1024,
        first: dt.date | None = None,
        last: dt.date | None = None,
    ) -> dict[dt.date, tuple[int, int]]:
        """Rewrite days holding more files than one per ``target_file_bytes``.

        Rows are unchanged; a crowded day is staged once and swapped in through
        a dynamic partition overwrite with about one file per target size.
        ``first`` and ``last`` limit the days looked at (say, last week's); without
        them undated chats are compacted too.
        Returns, for each rewritten day, its file count before and after.
        """
        self.finish_replacement()
        stats = self.files_per_day(first, last).withColumn(
            "wanted", F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_file_bytes)))
        )
        crowded_rows = (
            stats.where(F.col("files") > F.col("wanted")).select(self.partition_column, "wanted", "files").collect()
        )
        crowded = {r[0]: int(r[1]) for r in crowded_rows}
        before = {r[0]: int(r[2]) for r in crowded_rows}
        if not crowded:
            return {}
        days = sorted(d for d in crowded if d is not None)
        cols, day = self.columns(), F.col(self.partition_column)
        in_crowded = day.isin([date_literal(d) for d in days]) if days else F.lit(False)
        rows = self.read(provenance=True).where(in_crowded | day.isNull() if None in crowded else in_crowded)
        # Spread each day over as many write tasks as it needs files.
        wanted = F.lit(crowded.get(None, 1))
        if days:
            of_day = F.create_map(*[x for d in days for x in (date_literal(d), F.lit(crowded[d]))])
            wanted = F.when(day.isNull(), wanted).otherwise(of_day[day])
        row_hash = F.xxhash64(*[F.col(c) for c in cols if c != "messages"])
        stage = new_scratch_path(self.spark, "compaction")
        rows.write.partitionBy(self.partition_column).parquet(stage)
        with self._replacing_from(stage):
            staged = self.spark.read.schema(self.spark.table(self.name).schema).parquet(stage)
            # Files are dealt out in the write itself; reading the copy splits them anew.
            planned = staged.withColumn("_bucket", F.pmod(row_hash, wanted)).repartition(
                sum(crowded.values()), self.partition_column, "_bucket"
            )
            with _overwrite_mode(planned, "dynamic"):
                planned.select(*cols).write.insertInto(self.name, overwrite=True)
        self.spark.catalog.refreshTable(self.name)
        after = {r[0]: int(r[1]) for r in self.files_per_day(first, last).select(self.partition_column, "files").collect()}
        return {d: (before[d], after.get(d, 0)) for d in crowded}
