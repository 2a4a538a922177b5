"""The warehouse's tables for one source folder, built lazily layer by layer.

Nothing here runs Spark work except ``unified`` / ``star``, which number the
sales lines, and ``abc``, which ranks products: both are ordering passes that
store their result in the shared checkpoint folder. Reports that do not need
the surrogate key use ``unified_lines`` / ``star_lines`` and skip that pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderstar.operators import analytics, conform, extract, star
from orderstar.sources import readers, schemas


class LazyTables(Mapping):
    """Named tables built on first access, so a report touching two tables does
    not plan (or list the files of) the other nine."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


class SalesWarehouse:
    """All layers derived from the eleven source tables in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str,
                 first_year: int = extract.DEFAULT_FIRST_YEAR,
                 last_year: int = extract.DEFAULT_LAST_YEAR):
        self.spark = spark
        self.source_dir = source_dir
        self.first_year = first_year
        self.last_year = last_year

    # sources and raw extracts
    @cached_property
    def sources(self) -> Mapping[str, DataFrame]:
        return LazyTables({
            n: (lambda n=n: readers.read_source(self.spark, self.source_dir, n))
            for n in schemas.SOURCE_TABLES})

    @cached_property
    def raw(self) -> Mapping[str, DataFrame]:
        src = self.sources
        return LazyTables({
            "fact_internet_sales": lambda: extract.internet_sales(src["fact_internet_sales"]),
            "fact_reseller_sales": lambda: extract.reseller_sales(src["fact_reseller_sales"]),
            "dim_product": lambda: extract.product_flat(
                src["dim_product"], src["dim_product_subcategory"], src["dim_product_category"]),
            "dim_customer": lambda: extract.customer_geo(src["dim_customer"],
                                                         src["dim_geography"]),
            "dim_reseller": lambda: extract.reseller_geo(src["dim_reseller"],
                                                         src["dim_geography"]),
            "dim_territory": lambda: extract.territory(src["dim_sales_territory"]),
            "dim_date": lambda: extract.calendar_range(src["dim_date"], self.first_year,
                                                       self.last_year),
            "dim_promotion": lambda: extract.promotion(src["dim_promotion"]),
        })

    # trusted layer
    @cached_property
    def internet_lines(self) -> DataFrame:
        return conform.internet_lines(self.raw["fact_internet_sales"])

    @cached_property
    def reseller_lines(self) -> DataFrame:
        return conform.reseller_lines(self.raw["fact_reseller_sales"])

    @cached_property
    def unified_lines(self) -> DataFrame:
        """Both channels' lines without the surrogate key."""
        return conform.union_channels(self.internet_lines, self.reseller_lines)

    @cached_property
    def unified(self) -> DataFrame:
        """The trusted sales fact with its dense ``sale_key``."""
        return conform.with_sale_key(self.unified_lines)

    @cached_property
    def trusted(self) -> Mapping[str, DataFrame]:
        raw = self.raw
        return LazyTables({
            "dim_product": lambda: conform.product(raw["dim_product"]),
            "dim_customer": lambda: conform.customer(raw["dim_customer"]),
            "dim_reseller": lambda: conform.reseller(raw["dim_reseller"]),
            "dim_territory": lambda: conform.territory(raw["dim_territory"]),
            "dim_date": lambda: conform.calendar(raw["dim_date"]),
            "dim_promotion": lambda: conform.promotion(raw["dim_promotion"]),
        })

    # star schema
    @cached_property
    def channels(self) -> DataFrame:
        return star.channel_dimension(self.spark)

    @cached_property
    def time_dim(self) -> DataFrame:
        return star.time_dimension(self.trusted["dim_date"])

    @cached_property
    def product_dim(self) -> DataFrame:
        return star.product_dimension(self.trusted["dim_product"])

    @cached_property
    def customer_dim(self) -> DataFrame:
        return star.customer_dimension(self.trusted["dim_customer"])

    @cached_property
    def reseller_dim(self) -> DataFrame:
        return star.reseller_dimension(self.trusted["dim_reseller"])

    @cached_property
    def territory_dim(self) -> DataFrame:
        return star.territory_dimension(self.trusted["dim_territory"])

    @cached_property
    def star_lines(self) -> DataFrame:
        """The star fact without ``sale_key`` and ``channel_key``, for aggregates."""
        return star.sales_fact(self.unified_lines, None)

    @cached_property
    def star(self) -> DataFrame:
        return star.sales_fact(self.unified, self.channels)

    # analytic tables
    @cached_property
    def abc(self) -> DataFrame:
        return analytics.abc_curve(self.star_lines, self.product_dim)

    @cached_property
    def seasonality(self) -> DataFrame:
        return analytics.quarterly_seasonality(self.star_lines)
