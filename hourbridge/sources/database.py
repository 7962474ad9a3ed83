"""Read and write relational database tables over JDBC.

Spark can read and append in parallel but cannot update or delete. Changes are therefore written
in parallel to staging tables and applied by set-based statements in one transaction. A change may
have preconditions, which make it a compare-and-set: the transaction is serializable, and first deletes rows
that fail a precondition from the staging table. Reads also use staging tables to push down key lookups.

Table and column names can be overridden with ``{table: {"table": name, "columns": {column: name}}}``;
unmapped names default to the library's. Table names are used in SQL verbatim, so they may be
schema-qualified, while column names are quoted. Columns unknown to the library are never touched.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, nullcontext, suppress
from functools import partial
from typing import Any, Literal, NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourbridge.session import is_local, run_concurrently
from hourbridge.sources.storage import stage
from hourbridge.sources.tables import KEYS, SCHEMAS, Tables

MIN_ROWS_PER_READ = 5_000
LOAD_ATTEMPTS = 3
# SQLSTATE class for syntax errors, which include unknown tables and columns.
SQLSTATE_UNKNOWN_NAME = "42"
# SQLSTATE class for deadlocks and serialization failures, after which a transaction can be retried.
SQLSTATE_ROLLBACK = "40"
TRANSACTION_ATTEMPTS = 5
# JDBC constants for serializable isolation, and for LONGVARCHAR, LONGNVARCHAR, CLOB and NCLOB.
SERIALIZABLE = 8
LONG_TEXT_TYPES = (-1, -16, 2005, 2011)
# Non-key columns used for lookups. An existing database should have an index on each.
LOOKUP_COLUMNS = {"work_ledger": ["source_entry_id"]}
# Change columns with this prefix are only used by preconditions and are not written to the target table.
SEEN_PREFIX = "seen_"


class WritePrecondition(NamedTuple):
    """A condition that ``table`` must satisfy for a changed row to be written.

    ``on`` is the join key, as a (table column, change column) pair. ``exists`` requires a matching row (True),
    forbids one (False) or allows either (None). Every matching row must also be equal on the column pairs in ``same``.
    """

    table: str
    on: tuple[str, str]
    same: Mapping[str, str] | None = None
    exists: bool | None = True

    @classmethod
    def as_seen(
        cls, table: str, change_key: str, columns: Iterable[str]
    ) -> WritePrecondition:
        """Require that the row with this key exists and its ``columns`` equal the change's `SEEN_PREFIX` columns."""
        return cls(
            table,
            (KEYS[table], change_key),
            {name: SEEN_PREFIX + name for name in columns},
        )


class Change(NamedTuple):
    """Rows to insert, the keys and new values of rows to update, or the keys of rows to delete.

    ``claimed_by`` names a table that references the inserted keys, and the inserted column that identifies
    the referencing rows. Database-generated keys replace the supplied ones, including in later changes to
    that table. If keys are not generated, a key that no longer exceeds the maximum in both tables is a conflict.
    So is a row that fails any of the ``guards``. ``told_apart_by`` is the rows' unique column, by default the key.
    """

    action: Literal["insert", "update", "delete"]
    table: str
    rows: DataFrame
    claimed_by: tuple[str, str] | None = None
    guards: Sequence[WritePrecondition] = ()
    told_apart_by: str | None = None

    @property
    def row_name(self) -> str:
        return self.told_apart_by or KEYS[self.table]


class ChangeResult(NamedTuple):
    """Counts of written and conflicting rows for a change, with the ids of any conflicting rows."""

    written: int
    conflicts: int
    refused: DataFrame | None


class ChangeFailed(Exception):
    """The database rejected the change at ``position``, so none of the changes were applied."""

    def __init__(self, position: int, change: Change) -> None:
        super().__init__(f"could not {change.action} rows of {change.table}")
        self.position = position


class Database:
    """A database at a JDBC ``url``. Each read or write uses at most ``connections`` concurrent connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        names: Mapping[str, Mapping] | None = None,
    ) -> None:
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections
        self._names = names or {}

    def has_table(self, table: str) -> bool:
        return self._can_select("1", self._table(table))

    def require(self, table: str) -> None:
        """Raise ValueError if the table or any of its columns is missing."""
        if not self._can_select(
            columns := self._columns(table, _schema(table).names), self._table(table)
        ):
            raise ValueError(
                f"the database lacks the table {self._table(table)} or one of its columns {columns}"
            )

    def create(
        self, table: str, rows: DataFrame, generate_from: int | None = None
    ) -> None:
        """Create, load and index a table. ``generate_from`` makes the key an identity column starting at that value."""
        if self.has_table(table):
            raise ValueError(f"the database already has a table {self._table(table)}")
        key = self._column(table, KEYS[table])
        partitioned = rows.repartition(self._connections, KEYS[table])
        renamed = partitioned.toDF(
            *(self._column(table, name) for name in rows.columns)
        )
        self._load(self._table(table), renamed, key, generate_from)
        for column in LOOKUP_COLUMNS.get(table, ()):
            self.execute(
                f"CREATE INDEX {_make_unique_name('by')} ON {self._table(table)} ({self._columns(table, [column])})"
            )

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema, partitioned by key range; filters and projections are pushed down."""
        return self._select(
            table,
            self._key_ranges(self._table(table), self._columns(table, [KEYS[table]])),
        )

    def read_matching(
        self, table: str, values: DataFrame, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Fetch and materialize only the rows that match ``values`` on its single column.

        The values are loaded into a staging table, and each task pushes down a semi-join on an equal share of them.
        """
        (column,) = values.columns
        with self._staging() as load:
            lookup_table = load(values.dropna().distinct(), column)
            predicates = [
                f'{self._columns(table, [column])} IN (SELECT "{column}" FROM {lookup_table} WHERE {key_range})'
                for key_range in self._key_ranges(lookup_table, f'"{column}"')
            ]
            return stage(self._select(table, predicates).select(*columns))

    def highest(self, table: str, column: str) -> int:
        """Return the maximum of an integer column, or 0 if it has no values."""
        return self._ask(
            f"SELECT MAX({self._columns(table, [column])}) FROM {self._table(table)}"
        )

    def apply(self, *changes: Change) -> list[ChangeResult]:
        """Apply the changes in order, skipping conflicting rows. On failure, apply none and raise `ChangeFailed`."""
        with self._staging() as load:

            def stage_change(position: int) -> str:
                with _wrap_change_errors(position, changes[position]):
                    return load(changes[position].rows, changes[position].row_name)

            def build_result(
                change: Change, staging: str, conflicts: int
            ) -> ChangeResult:
                written = self._ask(f"SELECT COUNT(*) FROM {staging}")
                return ChangeResult(
                    written,
                    conflicts,
                    self._refused(change, staging) if conflicts else None,
                )

            staging_tables = run_concurrently(
                self.spark,
                *(partial(stage_change, position) for position in range(len(changes))),
            )
            conflicts = self._commit(changes, staging_tables)
            return run_concurrently(
                self.spark,
                *(
                    partial(build_result, *args)
                    for args in zip(changes, staging_tables, conflicts)
                ),
            )

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._transaction() as execute:
            for statement in statements:
                execute(statement)

    def _commit(
        self, changes: Sequence[Change], staging_tables: Sequence[str]
    ) -> list[int]:
        """Apply the staged changes and return their conflict counts, retrying on deadlock or serialization failure."""
        scripts = []
        for position, change in enumerate(changes):
            with _wrap_change_errors(position, change):
                scripts.append(
                    self._script(
                        change,
                        staging_tables[position],
                        list(zip(changes, staging_tables))[:position],
                    )
                )
        for attempts_left in reversed(range(TRANSACTION_ATTEMPTS)):
            conflicts = [0] * len(changes)
            try:
                with self._transaction(SERIALIZABLE) as execute:
                    for position, script in enumerate(scripts):
                        with _wrap_change_errors(position, changes[position]):
                            conflicts[position] = sum(
                                execute(statement) * counts_conflicts
                                for statement, counts_conflicts in script
                            )
                break
            except (ChangeFailed, Py4JJavaError) as error:
                if not (
                    attempts_left
                    and _get_sqlstate(error.__cause__ or error).startswith(
                        SQLSTATE_ROLLBACK
                    )
                ):
                    raise
        return conflicts

    def _script(
        self, change: Change, staging: str, prior_changes: list[tuple[Change, str]]
    ) -> list[tuple[str, bool]]:
        """Build the SQL statements for a change, each paired with whether its affected rows count as conflicts."""
        key = KEYS[change.table]
        columns = [
            name for name in change.rows.columns if not name.startswith(SEEN_PREFIX)
        ]
        foreign_key_updates = [
            self._claim(insert, insert_staging, staging)
            for insert, insert_staging in prior_changes
            if insert.claimed_by
            and insert.claimed_by[0] == change.table
            and KEYS[insert.table] in columns
            if self._generates_keys(insert.table)
        ]
        conflict_conditions = [
            condition
            for guard in change.guards
            for condition in self._breaches(guard, staging)
        ]
        if change.claimed_by and self._generates_keys(change.table):
            columns.remove(key)
        elif change.claimed_by:
            for table in (change.table, change.claimed_by[0]):
                max_key_query = f"SELECT MAX(g.{self._columns(table, [key])}) FROM {self._table(table)} g"
                conflict_conditions.append(f'"{key}" <= ({max_key_query})')
        return [
            *((statement, False) for statement in foreign_key_updates),
            *(
                (f"DELETE FROM {staging} WHERE {condition}", True)
                for condition in conflict_conditions
            ),
            (self._statement(change.action, change.table, columns, staging), False),
        ]

    def _claim(self, insert: Change, insert_staging: str, staging: str) -> str:
        """Build the UPDATE that copies database-generated keys into the staged rows that reference them."""
        table, (referencing_table, source_column) = insert.table, insert.claimed_by
        return f"""
            UPDATE {staging} SET "{KEYS[table]}" = (
                SELECT MAX(g.{self._columns(table, [KEYS[table]])}) FROM {self._table(table)} g
                WHERE g.{self._columns(table, [source_column])} = {staging}."{KEYS[referencing_table]}")
            WHERE "{KEYS[referencing_table]}" IN (SELECT s."{source_column}" FROM {insert_staging} s)"""

    def _breaches(self, guard: WritePrecondition, staging: str) -> Iterator[str]:
        """Yield SQL predicates that match staged rows violating the precondition."""

        def qualify_columns(column: str, staged_column: str) -> tuple[str, str]:
            return (
                f"g.{self._columns(guard.table, [column])}",
                f'{staging}."{staged_column}"',
            )

        def null_safe_equals(column: str, staged_column: str) -> str:
            current, expected = qualify_columns(column, staged_column)
            equal = f"{current} = {expected}"
            # SQL cannot compare long text types directly, but two strings are equal if each is a prefix of the other.
            if self._describe(guard.table, column, "getColumnType") in LONG_TEXT_TYPES:
                equal = f"{{fn LOCATE({current}, {expected})}} = 1 AND {{fn LOCATE({expected}, {current})}} = 1"
            return f"({equal} OR {current} IS NULL AND {expected} IS NULL)"

        lookup_query = f"SELECT 1 FROM {self._table(guard.table)} g WHERE {' = '.join(qualify_columns(*guard.on))}"
        if guard.exists is not None:
            yield f"{'NOT ' * guard.exists}EXISTS ({lookup_query})"
        if guard.same:
            all_equal = " AND ".join(
                null_safe_equals(*pair) for pair in guard.same.items()
            )
            yield f"EXISTS ({lookup_query} AND CASE WHEN {all_equal} THEN 0 ELSE 1 END = 1)"

    def _refused(self, change: Change, staging: str) -> DataFrame:
        key_ranges = self._key_ranges(staging, f'"{change.row_name}"')
        written = self.spark.read.jdbc(
            self._url, staging, predicates=key_ranges, properties=self._properties
        )
        return stage(
            change.rows.select(change.row_name).join(
                written, change.row_name, "left_anti"
            )
        )

    @contextmanager
    def _staging(self) -> Iterator[Callable[[DataFrame, str], str]]:
        """Yield a function that loads rows with a unique key into a staging table, which is dropped on exit."""
        staging_tables: list[str] = []

        def load(rows: DataFrame, unique_key: str) -> str:
            self._load(name := _make_unique_name("staging"), rows, unique_key)
            staging_tables.append(name)
            return name

        try:
            yield load
        finally:
            for name in staging_tables:
                self.execute(f"DROP TABLE {name}")

    def _select(self, table: str, predicates: list[str]) -> DataFrame:
        """Read one partition per predicate, mapped to the library's column names and types."""
        schema = _schema(table)
        rows = self.spark.read.jdbc(
            self._url,
            self._table(table),
            predicates=predicates,
            properties=self._properties,
        )
        return (
            rows.select(*(f"`{self._column(table, name)}`" for name in schema.names))
            .toDF(*schema.names)
            .to(schema)
        )

    def _statement(
        self, action: str, table: str, columns: list[str], staging: str
    ) -> str:
        target = self._table(table)
        key = self._columns(table, [KEYS[table]])
        staged_key = f's."{KEYS[table]}"'
        is_staged = f"{key} IN (SELECT {staged_key} FROM {staging} s)"
        if action == "insert":
            values = ", ".join(f'"{name}"' for name in columns)
            return f"INSERT INTO {target} ({self._columns(table, columns)}) SELECT {values} FROM {staging}"
        if action == "delete":
            return f"DELETE FROM {target} WHERE {is_staged}"
        assignments = (
            f'{self._columns(table, [name])} = (SELECT s."{name}" FROM {staging} s WHERE {staged_key} = {target}.{key})'
            for name in columns
            if name != KEYS[table]
        )
        return f"UPDATE {target} SET {', '.join(assignments)} WHERE {is_staged}"

    def _table(self, table: str) -> str:
        return self._names.get(table, {}).get("table", table)

    def _column(self, table: str, column: str) -> str:
        return self._names.get(table, {}).get("columns", {}).get(column, column)

    def _columns(self, table: str, columns: Iterable[str]) -> str:
        return ", ".join(f'"{self._column(table, column)}"' for column in columns)

    def _can_select(self, columns: str, name: str) -> bool:
        with closing(self._connect()) as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT {columns} FROM {name} WHERE 1 = 0"
                )
            except Py4JJavaError as error:
                if _get_sqlstate(error).startswith(SQLSTATE_UNKNOWN_NAME):
                    return False
                raise
        return True

    def _generates_keys(self, table: str) -> bool:
        return self._describe(table, KEYS[table], "isAutoIncrement")

    def _describe(self, table: str, column: str, method_name: str) -> Any:
        """Call the named JDBC ResultSetMetaData method for the column and return its result."""
        with closing(self._connect()) as connection:
            query = f"SELECT {self._columns(table, [column])} FROM {self._table(table)} WHERE 1 = 0"
            return getattr(
                connection.createStatement().executeQuery(query).getMetaData(),
                method_name,
            )(1)

    def _ask(self, query: str) -> int | None:
        with closing(self._connect()) as connection:
            result_set = connection.createStatement().executeQuery(query)
            return result_set.getLong(1) if result_set.next() else None

    def _key_ranges(self, name: str, key: str) -> list[str]:
        """Return predicates for equal-sized partitions. Spark's fixed key strides would be skewed by gaps in the ids."""
        partition_size = max(
            MIN_ROWS_PER_READ,
            self._ask(f"SELECT COUNT(*) FROM {name}") // self._connections + 1,
        )
        offset_clause = (
            f"ORDER BY {key} OFFSET {partition_size} ROWS FETCH NEXT 1 ROWS ONLY"
        )
        ranges, lower_bound = [], "1 = 1"
        while (
            boundary := self._ask(
                f"SELECT {key} FROM {name} WHERE {lower_bound} {offset_clause}"
            )
        ) is not None:
            ranges.append(f"{lower_bound} AND {key} < {boundary}")
            lower_bound = f"{key} >= {boundary}"
        return [*ranges, lower_bound]

    def _load(
        self, name: str, rows: DataFrame, key: str, generate_from: int | None = None
    ) -> None:
        """Create and load a table, dropping it if the load fails.

        A task that is retried after committing writes duplicate rows. Creating the unique index
        detects this, and the load is then retried.
        """
        identity = f'"{key}" BIGINT GENERATED BY DEFAULT AS IDENTITY (START WITH {generate_from})'
        empty = (rows if generate_from is None else rows.drop(key)).limit(0)
        for attempts_left in reversed(range(LOAD_ATTEMPTS)):
            empty.write.jdbc(self._url, name, properties=self._properties)
            try:
                if generate_from is not None:
                    self.execute(f"ALTER TABLE {name} ADD COLUMN {identity}")
                rows.write.option("numPartitions", self._connections).jdbc(
                    self._url, name, "append", self._properties
                )
                self.execute(
                    f'CREATE UNIQUE INDEX {_make_unique_name("key")} ON {name} ("{key}")'
                )
                return
            except (Py4JJavaError, PySparkException):
                self.execute(f"DROP TABLE {name}")
                if not attempts_left:
                    raise

    @contextmanager
    def _transaction(self, isolation: int | None = None) -> Iterator[Any]:
        with closing(self._connect()) as connection:
            if isolation:
                connection.setTransactionIsolation(isolation)
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement().executeUpdate
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self) -> Any:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self._properties)
        return java.sql.DriverManager.getConnection(self._url, properties)


def _schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid4().hex[:16]}"


def _get_sqlstate(error: BaseException) -> str:
    """Return the SQLSTATE of a JDBC error, or an empty string if there is none."""
    return isinstance(error, Py4JJavaError) and error.java_exception.getSQLState() or ""


@contextmanager
def _wrap_change_errors(position: int, change: Change) -> Iterator[None]:
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        raise ChangeFailed(position, change) from error


@contextmanager
def open_database(
    seed: Tables,
    needed: Iterable[str],
    url: str | None,
    *,
    create_missing: bool = False,
    generate_from: Mapping[str, int] | None = None,
    **options: Any,
) -> Iterator[Database]:
    """Yield the `Database` at ``url`` (embedded if unset) with these ``options``, after validating the needed tables.

    Tables are loaded from ``seed`` only for the embedded database or when ``create_missing`` is set.
    ``generate_from`` maps each such table with database-generated keys to its identity start value.
    """
    with nullcontext(url) if url else embedded_database(seed.spark) as jdbc_url:
        database = Database(seed.spark, jdbc_url, **options)

        def ensure_table(name: str) -> None:
            if (create_missing or not url) and not database.has_table(name):
                database.create(name, seed[name], (generate_from or {}).get(name))
            database.require(name)

        run_concurrently(seed.spark, *(partial(ensure_table, name) for name in needed))
        yield database


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of an empty in-memory Derby database that is dropped on exit.

    It runs in-process and opens no port, so tasks can only reach it in local mode.
    """
    if not is_local(spark):
        raise ValueError(
            "executors cannot reach an embedded database; pass the URL of a shared one"
        )
    system = spark._jvm.java.lang.System
    if system.getProperty("derby.stream.error.file") is None:
        system.setProperty(
            "derby.stream.error.file",
            f"{tempfile.mkdtemp(prefix='hourbridge-')}/derby.log",
        )
    url = f"jdbc:derby:memory:hourbridge_{uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield url
    finally:
        # Derby reports a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            connect(f"{url};drop=true")
