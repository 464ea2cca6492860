"""Atomic upserts on plain Parquet, for clusters without a table format that supports ``MERGE``.

Each commit writes a folder with only the rows it adds (``_sign`` 1) and retracts (``_sign`` -1). The folder
becomes visible once Spark writes its success marker, so an interrupted commit can safely be retried.
Readers take the latest row per key, and downstream tables consume the signed changes.

Within a commit, rows are range-partitioned by the first key, with a separate partition for nulls. An update
reads only the affected partitions, so its cost scales with the size of the change rather than the table.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import StructType

from deskpulse.functions.sql import exprs, is_one_of, literal
from deskpulse.operators.ranking import get_latest_records
from deskpulse.operators.skew import get_broadcast_threshold, fits_broadcast, task_count
from deskpulse.sources import files

IDS_PER_RANGE = 2**18
_DAYS_PER_RANGE = 128
# Range numbers wrap modulo this value, which caps the partition count even for IDs spread over all 64 bits.
_MAX_PARTITIONS = 4096
_MAX_PUSHED_RANGES = 32
_BYTES_PER_VALUE = 32
# Rows per ID above which a partition is considered too skewed for a single task.
_MAX_ROWS_PER_ID = 2

_CHANGES, _SNAPSHOT = "changes", "snapshot"


class ChangeScope:
    """The column values affected by a change. The source DataFrame should be cheap to read."""

    def __init__(self, rows: DataFrame, *columns: str):
        self.columns = columns
        self._values = rows.selectExpr(
            *(f"{name} AS _touched_{name}" for name in columns)
        )
        self._spans: dict[str, list[Row]] = {}

    def spans(self, partition_expr: str) -> list[Row]:
        """Collect the first column's bounds (``low``, ``high``) and the row count (``n``) per partition.

        ``partition_expr`` must have bounded cardinality.
        """
        if partition_expr not in self._spans:
            agg_exprs = exprs(
                f"min({self.columns[0]}) AS low",
                f"max({self.columns[0]}) AS high",
                "count(*) AS n",
            )
            grouped = self._values.toDF(*self.columns).groupBy(
                *exprs(f"{partition_expr} AS partition")
            )
            self._spans[partition_expr] = grouped.agg(*agg_exprs).collect()
        return self._spans[partition_expr]

    def narrow(
        self,
        df: DataFrame,
        partition_expr: str = "'all'",
        among: Collection[int] | None = None,
    ) -> DataFrame:
        """Filter ``df`` to the rows in scope with a semi join.

        ``df`` must have no hot keys, since it is shuffled unless the scope is small enough to broadcast.
        If ``among`` lists all partitions of ``df``, scope values in other partitions are pruned before the join.
        """
        spans = [
            span
            for span in self.spans(partition_expr)
            if among is None or span.partition in among
        ]
        values_df = self._values
        if len(spans) < len(self.spans(partition_expr)):
            partition_filter = is_one_of(
                partition_expr, (span.partition for span in spans)
            )
            values_df = (
                values_df.toDF(*self.columns)
                .where(partition_filter)
                .toDF(*values_df.columns)
            )
        values_df = values_df.distinct()
        if _BYTES_PER_VALUE * len(self.columns) * sum(
            span.n for span in spans
        ) <= get_broadcast_threshold(df.sparkSession):
            values_df = broadcast(values_df)
        join_condition = " AND ".join(
            f"{name} <=> _touched_{name}" for name in self.columns
        )
        return df.join(values_df, expr(join_condition), "left_semi")


class KeyedTable:
    """A table with one row per key, updated through numbered commits from a single writer.

    ``ids_per_range`` sets the partition size if the first key is an ID, and must not change once the table
    exists. Files are never deleted; ``obsolete_folders`` lists what a retention job can remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        ids_per_range: int = IDS_PER_RANGE,
    ):
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self._range_bits = (ids_per_range - 1).bit_length()
        self._schema = None

    @property
    def last_commit(self) -> int:
        """The latest commit number, or 0 if the table has no commits."""
        return max(map(_parse_commit_number, self._commits()), default=0)

    @property
    def id_range(self) -> str:
        """The SQL expression for the range number of the first key, which must be an ID."""
        return f"shiftright({self.keys[0]}, {self._range_bits})"

    def read(
        self,
        scope: ChangeScope | None = None,
        where: str = "true",
        whole_ranges: bool = False,
    ) -> DataFrame:
        """Return the current rows, optionally filtered by ``scope`` and ``where``.

        Both filters apply before deduplication. This is safe on any column, since a retraction
        repeats the row that it cancels. With ``whole_ranges``, the result includes at least every row
        in the ID ranges that overlap the scope.
        """
        histories = self._histories(self._commits(), scope)
        where = f"({where}) AND ({self._bounds(scope, whole_ranges)})"
        return self._current(histories.values(), None if whole_ranges else scope, where)

    def additions(self, scope: ChangeScope) -> DataFrame:
        """Return the current and recently replaced rows in ``scope``, each with the ``_commit`` that added it."""
        folders = chain(*self._histories(self._commits(), scope).values())
        return self._scan(folders, scope, f"_sign > 0 AND ({self._bounds(scope)})")

    def narrow(self, rows: DataFrame, scope: ChangeScope) -> DataFrame:
        """Filter ``rows`` to ``scope``. Both must use this table's key columns."""
        return scope.narrow(rows, self._partition)

    def changes(self, after: int) -> DataFrame:
        """Return the rows added and retracted by all commits later than ``after``, with their ``_sign``."""
        later_commits = [
            commit
            for commit in self._commits()
            if _CHANGES in commit and _parse_commit_number(commit) > after
        ]
        folders = (
            files.glob_paths(self.spark, f"{self.path}/{commit}/part=*")
            for commit in later_commits
        )
        return self._scan(chain(*folders)).drop("_commit")

    def commit(
        self, changes_df: DataFrame, number: int | None = None, clustered: bool = False
    ) -> None:
        """Write signed rows as commit ``number``, which must be higher than all previous commit numbers.

        A row may replace another without retracting it, provided that reads filter only on key columns.
        Set ``clustered`` to skip the shuffle when rows are already clustered by partition.
        """
        last_commit = self.last_commit
        number = last_commit + 1 if number is None else number
        if number <= last_commit:
            raise ValueError(
                f"{self.path} is already at commit {last_commit}, so it cannot take commit {number}"
            )
        if not last_commit:
            self._schema = StructType([*changes_df.schema]).add("_commit", "long")
            layout = {
                "range_bits": self._range_bits,
                "schema": self._schema.jsonValue(),
            }
            files.write_bytes(
                self.spark, f"{self.path}/layout.json", json.dumps(layout).encode()
            )
        self._write(changes_df, number, _CHANGES, clustered)

    def commit_groups(
        self,
        scope: ChangeScope,
        rows: DataFrame,
        agg_exprs: Sequence[str],
        build_changes: Callable[[DataFrame], DataFrame],
        number: int | None = None,
    ) -> None:
        """Aggregate the ``rows`` in ``scope`` by ID key and commit the signed rows from ``build_changes``.

        Rows are normally shuffled once, directly to the task that writes their partition. If a partition is
        skewed, they are aggregated by key first and shuffled again, so no task receives all rows of a hot key.
        """
        partition_sizes = [span.n for span in scope.spans(self._id_partition)]
        is_balanced = (
            max(partition_sizes, default=0) <= _MAX_ROWS_PER_ID * 2**self._range_bits
        )
        partitioned_df = rows.selectExpr(
            "*", f"CAST({self._id_partition} AS INT) AS part"
        )
        if is_balanced:
            n_tasks = min(
                task_count(self.spark, sum(partition_sizes)),
                max(1, len(partition_sizes)),
            )
            partitioned_df = partitioned_df.repartitionById(n_tasks, col("part"))
        self.commit(
            build_changes(
                partitioned_df.groupBy(*self.keys, "part")
                .agg(*exprs(*agg_exprs))
                .drop("part")
            ),
            number,
            is_balanced,
        )

    def replace(
        self, scope: ChangeScope, rows: DataFrame, number: int | None = None
    ) -> None:
        """Replace the table's contents within ``scope`` with ``rows``, writing only the differences."""
        changes_df = rows.selectExpr("*", "1 AS _sign")
        if self.last_commit:
            combined_df = changes_df.unionByName(
                self.read(scope).selectExpr("*", "-1 AS _sign")
            )
            changes_df = (
                combined_df.groupBy(*rows.columns)
                .agg(*exprs("CAST(sum(_sign) AS INT) AS _sign"))
                .where("_sign <> 0")
            )
        self.commit(changes_df, number)

    def accumulate(
        self, deltas_df: DataFrame, count: str, number: int | None = None
    ) -> None:
        """Add signed deltas to the per-key totals, removing a key when its ``count`` column reaches 0."""
        scope = ChangeScope(deltas_df, self.keys[0])
        combined_df = (
            deltas_df.unionByName(self.read(scope)) if self.last_commit else deltas_df
        )
        sum_exprs = (
            f"sum({name}) AS {name}"
            for name in deltas_df.columns
            if name not in self.keys
        )
        self.replace(
            scope,
            combined_df.groupBy(*self.keys)
            .agg(*exprs(*sum_exprs))
            .where(f"{count} > 0"),
            number,
        )

    def insert_new(
        self,
        rows: DataFrame,
        number: int | None = None,
        scope: ChangeScope | None = None,
    ) -> None:
        """Insert the ``rows`` whose key does not exist yet. A ``scope`` that covers them limits the scan."""
        if self.last_commit:
            rows = rows.join(self.read(scope), self.keys, "left_anti").select(
                *rows.columns
            )
        self.commit(rows.selectExpr("*", "1 AS _sign"), number)

    def compact(self, max_folders: int = 16) -> None:
        """Write a snapshot of each partition whose history has more than ``max_folders`` folders.

        Compaction does not change query results, so it can run at any time, even concurrently with the writer.
        """
        commits = self._commits()
        fragmented_partitions = {
            name: folders
            for name, folders in self._histories(commits).items()
            if len(folders) > max_folders
        }
        if fragmented_partitions:
            current_df = self._current(fragmented_partitions.values()).selectExpr(
                "*", "1 AS _sign"
            )
            snapshot_path = self._write(
                current_df, max(map(_parse_commit_number, commits)), _SNAPSHOT
            )
            # Empty partitions need a folder too, or their history would still be read.
            for name in fragmented_partitions:
                files.make_folder(self.spark, f"{snapshot_path}/{name}")

    def obsolete_folders(self) -> list[str]:
        """List partition folders superseded by a snapshot. Delete them only once downstream tables have caught up."""
        commits = self._commits()
        active_folders = set(chain(*self._histories(commits).values()))
        return [
            folder
            for folder in self._partition_folders(commits, "*")
            if folder not in active_folders
        ]

    def _commits(self) -> list[str]:
        return files.list_folders_with_marker(
            self.spark, self.path, files.SUCCESS_MARKER
        )

    def _partition_folders(self, commits: Iterable[str], pattern: str) -> list[str]:
        completed_commits = set(commits)
        folders = files.glob_paths(self.spark, f"{self.path}/*/part={pattern}")
        return [
            folder for folder in folders if folder.split("/")[-2] in completed_commits
        ]

    def _histories(
        self, commits: Iterable[str], scope: ChangeScope | None = None
    ) -> Mapping[str, list[str]]:
        """Map each partition in scope to its folders, oldest first, starting at its latest snapshot."""
        spans = self._spans(scope)
        pattern = (
            "*"
            if spans is None
            else f"{{{','.join(str(span.partition) for span in spans)}}}"
        )
        histories = defaultdict(list)
        for folder in self._partition_folders(commits, pattern):
            commit, partition = folder.split("/")[-2:]
            if _SNAPSHOT in commit:
                histories[partition].clear()
            histories[partition].append(folder)
        return histories

    def _spans(self, scope: ChangeScope | None) -> list[Row] | None:
        return (
            scope.spans(self._partition)
            if scope and scope.columns[0] == self.keys[0]
            else None
        )

    def _bounds(self, scope: ChangeScope | None, whole_ranges: bool = False) -> str:
        """Build a pushdown predicate covering all rows in scope, so Parquet can skip pages within a partition."""
        spans, key = self._spans(scope), self.keys[0]
        if spans is None or len(spans) > _MAX_PUSHED_RANGES:
            return "true"
        bounds = [(span.low, span.high) for span in spans if span.low is not None]
        if whole_ranges:
            range_mask = 2**self._range_bits - 1
            bounds = [(low & ~range_mask, high | range_mask) for low, high in bounds]
        return " OR ".join(
            [
                f"{key} IS NULL",
                *(
                    f"{key} BETWEEN {literal(low)} AND {literal(high)}"
                    for low, high in bounds
                ),
            ]
        )

    @property
    def _stored_schema(self) -> StructType:
        if self._schema is None:
            if not self.last_commit:
                raise FileNotFoundError(f"nothing has been committed to {self.path}")
            layout = json.loads(
                files.read_bytes(self.spark, f"{self.path}/layout.json")
            )
            if layout["range_bits"] != self._range_bits:
                raise ValueError(
                    f"{self.path} was written with {2 ** layout['range_bits']} ids per range"
                )
            self._schema = StructType.fromJson(layout["schema"])
        return self._schema

    @property
    def _partition(self) -> str:
        key = self.keys[0]
        date_range_expr = f"unix_date(CAST({key} AS DATE)) div {_DAYS_PER_RANGE}"
        range_expr_by_type = {
            "long": self.id_range,
            "date": date_range_expr,
            "timestamp_ntz": date_range_expr,
        }
        return self._wrapped(
            range_expr_by_type.get(self._stored_schema[key].dataType.typeName(), "0")
        )

    @property
    def _id_partition(self) -> str:
        return self._wrapped(self.id_range)

    def _wrapped(self, range_expr: str) -> str:
        return f"IF({self.keys[0]} IS NULL, -1, pmod({range_expr}, {_MAX_PARTITIONS}))"

    def _current(
        self,
        histories: Collection[list[str]],
        scope: ChangeScope | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Return the latest row for each key.

        Partitions with a single folder need no deduplication. For the others, if the deltas are small,
        the base data is filtered with a broadcast anti join to avoid shuffling it.
        """

        def read_latest(folders: list[str]) -> DataFrame:
            return get_latest_records(
                self._scan(folders, scope, where), self.keys, ["_commit", "_sign"]
            )

        unchanged_folders = [folders[0] for folders in histories if len(folders) == 1]
        base_folders = [folders[0] for folders in histories if len(folders) > 1]
        delta_folders = [folder for folders in histories for folder in folders[1:]]
        current_df = self._scan(base_folders or unchanged_folders, scope, where)
        if delta_folders:
            join_key = f"struct({', '.join(self.keys)})"
            changed_keys_df = self._scan(delta_folders).selectExpr(
                f"{join_key} AS _changed"
            )
            if not fits_broadcast(current_df) and self._are_few(changed_keys_df):
                unchanged_df = current_df.join(
                    broadcast(changed_keys_df),
                    expr(f"{join_key} = _changed"),
                    "left_anti",
                )
                current_df = unchanged_df.union(read_latest(delta_folders))
            else:
                current_df = read_latest([*base_folders, *delta_folders])
            if unchanged_folders:
                current_df = current_df.union(
                    self._scan(unchanged_folders, scope, where)
                )
        return current_df.where("_sign > 0").drop("_sign", "_commit")

    def _are_few(self, keys: DataFrame) -> bool:
        """Return whether ``keys`` can be broadcast. Also counts rows, as compressed size alone would admit millions."""
        return fits_broadcast(keys) and _BYTES_PER_VALUE * len(
            self.keys
        ) * keys.count() <= get_broadcast_threshold(self.spark)

    def _scan(
        self,
        folders: Iterable[str],
        scope: ChangeScope | None = None,
        where: str = "true",
    ) -> DataFrame:
        folders = list(folders)
        changelog_df = (
            self.spark.read.schema(self._stored_schema).parquet(*folders).where(where)
        )
        if scope is None:
            return changelog_df
        if self._spans(scope) is None:
            return scope.narrow(changelog_df)
        return scope.narrow(
            changelog_df,
            self._partition,
            among={int(folder.rpartition("=")[2]) for folder in folders},
        )

    def _write(
        self, rows: DataFrame, number: int, commit_type: str, clustered: bool = False
    ) -> str:
        folder = f"{self.path}/{number:012d}-{commit_type}-{uuid4().hex}"
        partitioned_df = rows.selectExpr(
            "*", f"{number:d}L AS _commit", f"{self._partition} AS part"
        )
        partitioned_df = (
            partitioned_df
            if clustered
            else partitioned_df.hint("rebalance", col("part"))
        )
        sorted_df = partitioned_df.sortWithinPartitions("part", self.keys[0])
        sorted_df.write.partitionBy("part").options(
            **files.SUCCESS_MARKER_OPTIONS, **files.FAST_PARQUET_OPTIONS
        ).parquet(folder)
        return folder


def _parse_commit_number(commit: str) -> int:
    return int(commit.partition("-")[0])
