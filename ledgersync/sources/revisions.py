"""Apply back-office revisions (edits, cancellations and reissues) to source transactions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgersync.operators.lookup import skew_aware_join
from ledgersync.sources.schemas import REVISED_TABLES, REVISION_SCHEMAS
from ledgersync.sources.tables import Sources


def revised(sources: Sources) -> Sources:
    """Return sources with each revised transaction's rows replaced by its non-deleted revisions."""

    def load_table(name: str) -> DataFrame:
        if name not in REVISED_TABLES:
            return sources[name]
        revisions = sources[f"{name}_revision"]
        unchanged_df = skew_aware_join(
            sources[name], revisions.select("txn_id").distinct(), ["txn_id"], "anti"
        )
        return unchanged_df.unionByName(
            revisions.filter(~col("deleted")).drop("deleted")
        )

    return Sources(load_table)


def get_revised_transactions(sources: Sources) -> DataFrame:
    """Return the distinct ``txn_id`` values across all revision tables."""
    txn_id_dfs = (sources[name].select("txn_id") for name in REVISION_SCHEMAS)
    return reduce(DataFrame.union, txn_id_dfs).distinct()
