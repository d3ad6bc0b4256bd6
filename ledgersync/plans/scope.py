"""Store, product and date filters that define a feed's scope."""

from collections.abc import Collection
from dataclasses import dataclass, field, replace
from functools import cached_property
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, conv, sha2, substring, sum_distinct

from ledgersync.functions.codes import product_number
from ledgersync.sources.tables import Sources
from ledgersync.storage.frames import create_literal_df

# Scope of the predefined queries; the jobs take all of these as arguments.
HOME_STORE = 1
BOARDS_CATEGORY = 5
BACKFILL_DAYS = (20260101, 20260131)

# The client ID used to record stock corrections.
CORRECTION_ACCOUNT = 0

# Maximum number of product codes to push down as an IN filter; longer lists use a semi join.
MAX_CODES_IN_FILTER = 1000
# Number of leading hex digits taken from each hash; their values sum to a product list's digest.
_DIGEST_HEX_DIGITS = 15


@dataclass(frozen=True)
class Scope:
    """A filter on store, products and categories, where None means unrestricted.

    ``products`` holds product numbers, as a collection or a DataFrame with a ``product_no`` column.
    ``codes`` is a cache populated by `resolve`. It only speeds up reads and only applies to the
    catalogue in ``looked_up_in``, so a scope remains valid when the catalogue changes.
    """

    store: int | None = None
    products: Collection[int] | DataFrame | None = None
    categories: Collection[int] | None = None
    codes: Collection[str] = field(default=(), repr=False)
    looked_up_in: DataFrame | None = field(default=None, repr=False)

    @property
    def takes_all_products(self) -> bool:
        return self.products is None and self.categories is None

    @cached_property
    def selection(self) -> dict:
        """A compact, canonical representation of the selected products and categories."""
        categories = None if self.categories is None else sorted(set(self.categories))
        products_hash = None if self.products is None else _hash_products(self.products)
        return {"products": products_hash, "categories": categories}

    def product_table(self, spark: SparkSession) -> DataFrame:
        if isinstance(self.products, DataFrame):
            return self.products
        return create_literal_df(
            spark, ([number] for number in self.products), {"product_no": "bigint"}
        )

    def in_store(self) -> Column:
        store_id = col("store_id")
        return store_id.isNotNull() if self.store is None else store_id == self.store

    def resolve(self, sources: Sources) -> "Scope":
        """Return this scope with its product codes cached, unless they exceed the filter limit.

        A list of codes can be pushed down to Parquet or a database, so lines for other products
        are filtered out at the source.
        """
        product_df = sources["product"]
        if self.takes_all_products or product_df is self.looked_up_in:
            return self
        codes_df = self.catalogue(product_df).select("product_code").dropna()
        codes = [code for (code,) in codes_df.take(MAX_CODES_IN_FILTER + 1)]
        if len(codes) > MAX_CODES_IN_FILTER:
            return self
        return replace(self, codes=sorted(set(codes)), looked_up_in=product_df)

    def catalogue(self, product_df: DataFrame) -> DataFrame:
        """Return the rows of the product table that are in scope."""
        if self.categories is not None:
            product_df = product_df.filter(
                col("category_id").isin(list(self.categories))
            )
        if isinstance(self.products, DataFrame):
            return product_df.join(
                self.products, product_number() == col("product_no"), "semi"
            )
        if self.products is not None:
            return product_df.filter(product_number().isin(list(self.products)))
        return product_df

    def keep_products(self, df: DataFrame, product_df: DataFrame) -> DataFrame:
        """Drop rows of other products early, so that they are never shuffled."""
        if product_df is self.looked_up_in:
            return df.filter(self._has_code)
        if self.takes_all_products:
            return df
        codes_df = self.catalogue(product_df).select(
            col("product_code").alias("wanted_code")
        )
        return df.join(codes_df, col("product_code") == col("wanted_code"), "semi")

    @cached_property
    def _has_code(self) -> Column:
        return col("product_code").isin(list(self.codes))


def listed_products_scope(sources: Sources, store: int | None = HOME_STORE) -> Scope:
    """Return a scope for the ``listed_product`` table in one store, or in all stores if None."""
    return Scope(store=store, products=sources["listed_product"])


def between_days(first_day: int, last_day: int) -> Column:
    """Match rows whose date key is within the inclusive range."""
    if first_day > last_day:
        raise ValueError(f"the first day {first_day} is after the last day {last_day}")
    return col("date_key").between(first_day, last_day)


def is_return() -> Column:
    """Match returns: movements with a negative quantity."""
    return col("qty_milli") < 0


def is_client_return() -> Column:
    """Match returns that are not stock corrections."""
    return is_return() & ~col("client_id").eqNullSafe(CORRECTION_ACCOUNT)


def is_purchase() -> Column:
    """Match client purchases: lines and movements with a positive quantity."""
    return col("qty_milli") > 0


def _hash_products(products: Collection[int] | DataFrame) -> int:
    if not isinstance(products, DataFrame):
        digests = (sha256(str(number).encode()).hexdigest() for number in set(products))
        return sum(int(digest[:_DIGEST_HEX_DIGITS], 16) for digest in digests)
    digest = sha2(col("product_no").cast("string"), 256)
    prefix_value = conv(substring(digest, 1, _DIGEST_HEX_DIGITS), 16, 10).cast(
        "decimal(28)"
    )
    return int(products.agg(sum_distinct(prefix_value)).first()[0] or 0)
