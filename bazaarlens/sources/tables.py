"""Checked loading of the marketplace tables.

A table is read from ``<folder>/<name>.parquet`` (a file or a folder of part
files).  Its stored schema is compared with the declared one before any data
is read: a missing column or one that cannot be read losslessly as the
declared type fails at once, undeclared columns are dropped, and nothing else
about the rows changes.  Repeats, NULLs and odd spellings pass through, since
several reports count them on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from bazaarlens.sources.schemas import ALL_TABLE_NAMES, TABLE_NAMES, table_schema


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it as another type."""


_NARROWER_INTS = {
    IntegerType(): (ByteType(), ShortType(), IntegerType()),
    LongType(): (ByteType(), ShortType(), IntegerType(), LongType()),
}


def _readable_as(stored: DataType, declared: DataType) -> bool:
    """Whether every value of ``stored`` converts to ``declared`` without loss."""
    if stored == declared:
        return True
    if declared in _NARROWER_INTS:
        return stored in _NARROWER_INTS[declared]
    if isinstance(declared, DecimalType) and isinstance(stored, DecimalType):
        return (
            stored.scale <= declared.scale
            and stored.precision - stored.scale <= declared.precision - declared.scale
        )
    return False


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` with the declared types.

    Raises :class:`SchemaMismatch` naming every missing or mistyped column.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif not _readable_as(stored[field.name], field.dataType):
            problems.append(
                f"{field.name}: stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(
        [
            F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one declared table from ``folder`` and check it against its schema."""
    return conform(spark.read.parquet(table_path(folder, name)), table_schema(name), name)


class MarketplaceTables:
    """The tables that the reports draw on, as lazy DataFrames.

    Built either from a folder, where each table is read and checked on
    first use so that a report touches only what it needs, or from
    DataFrames already at hand.
    """

    def __init__(
        self,
        frames: dict[str, DataFrame] | None = None,
        spark: SparkSession | None = None,
        folder: str | None = None,
    ):
        self._frames = dict(frames or {})
        self._spark = spark
        self._folder = folder
        self._derived: dict[str, DataFrame] = {}

    def with_derived(self, **tables: DataFrame) -> MarketplaceTables:
        """A bundle that also carries stored intermediate tables, by name.

        Reports that need ``order_totals`` or ``order_product_totals`` use a
        carried table instead of computing it again, so a caller running
        many reports computes each intermediate once.
        """
        bundle = MarketplaceTables(self._frames, self._spark, self._folder)
        bundle._derived = {**self._derived, **tables}
        return bundle

    def derived(self, name: str) -> DataFrame | None:
        """A carried intermediate table, or None."""
        return self._derived.get(name)

    def table(self, name: str) -> DataFrame:
        if name not in ALL_TABLE_NAMES:
            raise KeyError(name)
        if name not in self._frames:
            if self._spark is None or self._folder is None:
                raise KeyError(f"no {name} table was given")
            self._frames[name] = read_table(self._spark, self._folder, name)
        return self._frames[name]

    @property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def order_payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def category_names(self) -> DataFrame:
        return self.table("category_names")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def order_reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def zip_locations(self) -> DataFrame:
        return self.table("zip_locations")

    def items(self) -> dict[str, DataFrame]:
        """The seven tables of the standard reports."""
        return {name: self.table(name) for name in TABLE_NAMES}


def load_tables(spark: SparkSession, folder: str, lazy: bool = True) -> MarketplaceTables:
    """Bundle the tables stored under ``folder``.

    With ``lazy`` (the default) a table's schema is checked when a report
    first uses it; otherwise those of the standard reports are checked now.
    """
    tables = MarketplaceTables(spark=spark, folder=folder)
    if not lazy:
        tables.items()
    return tables


def tables_from_frames(frames: dict[str, DataFrame]) -> MarketplaceTables:
    """Bundle DataFrames already in memory (for example built in a test)."""
    return MarketplaceTables({name: conform(df, table_schema(name), name) for name, df in frames.items()})
