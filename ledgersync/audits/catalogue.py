"""Find mismatches between the catalogue, the product list and the codes used in transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from ledgersync.functions.codes import normalize_product_code, product_number
from ledgersync.functions.columns import total
from ledgersync.plans.feeds import union_all
from ledgersync.sources.tables import Sources

_PRODUCT_CODE_TABLES = ("sale_line", "sale_price", "movement")


def find_scope_mismatches(
    sources: Sources, listed_products: DataFrame, category_id: int, store_id: int
) -> DataFrame:
    """Return codes in the product list or the category but not both, with the store's sales totals.

    Listed product numbers with no catalogue match are also reported, as ``unknown_number``.
    """
    products = sources["product"].filter(col("product_code").isNotNull())
    is_listed = product_number() == col("product_no")
    status = when(col("in_category"), "category_only").otherwise("listed_only")
    mismatches = (
        products.groupBy("product_code")
        .agg(F.max(col("category_id").eqNullSafe(category_id)).alias("in_category"))
        .join(listed_products.distinct(), is_listed, "left")
        .filter(col("product_no").isNotNull() != col("in_category"))
        .select(status.alias("status"), "product_code")
    )
    sales_totals = (
        sources["sale_line"]
        .filter(col("store_id") == store_id)
        .groupBy("product_code")
        .agg(count("*").alias("line_count"), total("qty_milli").alias("qty_milli"))
    )
    unknown_numbers = listed_products.join(products, is_listed, "anti").select(
        lit("unknown_number").alias("status"),
        col("product_no").cast("string").alias("product_code"),
    )
    mismatches_with_sales = mismatches.join(sales_totals, "product_code", "left")
    return unknown_numbers.unionByName(
        mismatches_with_sales, allowMissingColumns=True
    ).fillna(0)


def find_unknown_codes(sources: Sources) -> DataFrame:
    """Find codes not in the catalogue and suggest a match, ignoring padding and leading zeros."""
    catalogue = sources["product"].select("product_code")
    used_codes = union_all(
        sources[name].select(lit(name).alias("source"), "product_code")
        for name in _PRODUCT_CODE_TABLES
    )
    unknown_codes = (
        used_codes.filter(col("product_code").isNotNull())
        .groupBy("source", "product_code")
        .agg(count("*").alias("row_count"))
        .join(catalogue, "product_code", "anti")
    )
    candidates = catalogue.groupBy(normalize_product_code().alias("plain")).agg(
        count_distinct("product_code").alias("candidates"),
        F.min("product_code").alias("least"),
    )
    return unknown_codes.join(
        candidates, normalize_product_code() == col("plain"), "left"
    ).select(
        "source",
        "product_code",
        "row_count",
        coalesce("candidates", lit(0)).alias("candidate_count"),
        when(col("candidates") == 1, col("least")).alias("suggested_code"),
    )
