"""Streaming join of returns to invoices, with each stream expected in posting order.

A return is settled once the invoice watermark passes the end of its join window. Until then it is
buffered in a small pending table, along with the invoices that a pending or future return can
still match. A late row may affect returns that are already settled, so it is stored separately
and its transaction is rematched against the archived rows on every read.

The pending table replaces the state store of a stream-stream join. Such a join cannot split a hot
key, emits no unmatched returns while the streams are idle, and makes several state lookups per
row, which is slow when processing a backlog.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from ledgersync.functions.dates import epoch_micros
from ledgersync.operators.lookup import skew_aware_semi_join, skew_aware_join
from ledgersync.plans.joins import INVOICE_KEY, LINE_KEY
from ledgersync.plans.scope import is_return
from ledgersync.storage.scratch import cached
from ledgersync.storage.tables import Table, TableSet
from ledgersync.streaming.runner import RUN_ONCE, StreamOptions, start_stream

MAX_WAIT = timedelta(days=7)
_WAIT_MICROS = MAX_WAIT // timedelta(microseconds=1)
_MIN_TIMESTAMP_MICROS = -(2**62)

_ITEM_SCHEMA = {
    "txn_id": "bigint",
    "store_id": "bigint",
    "product_code": "string",
    "qty_milli": "bigint",
}
SETTLED = Table(
    "settled_returns",
    {
        **_ITEM_SCHEMA,
        "matched": "boolean",
        "invoice_no": "bigint",
        "wait_seconds": "bigint",
    },
)
# Holds both returns and invoices; invoices have a null quantity. Timestamps are in microseconds.
PENDING = Table("waiting", {**_ITEM_SCHEMA, "invoice_no": "bigint", "posted": "bigint"})
ARCHIVE = Table("archive", PENDING.schema)
LATE = Table("late", PENDING.schema)


def stream_return_matches(
    movements: DataFrame,
    invoices: DataFrame,
    target: TableSet,
    options: StreamOptions = RUN_ONCE,
    watermark_delay: timedelta = timedelta(days=1),
) -> StreamingQuery:
    """Join each return to every invoice of its transaction posted within `MAX_WAIT` of it.

    A row's posting time may lag earlier batches by up to ``watermark_delay``. Older rows go to
    `LATE`; they are still matched, but slow down `read_return_matches`.
    """
    delay_micros = watermark_delay // timedelta(microseconds=1)
    posted = col("posted")

    def process_batch(batch_df: DataFrame, batch_id: int, metadata: Mapping) -> None:
        prev_watermarks = {
            "returns": _MIN_TIMESTAMP_MICROS,
            "invoices": _MIN_TIMESTAMP_MICROS,
            **target.notes.get("complete_before", {}),
        }
        is_late = posted < when(_is_invoice(), prev_watermarks["invoices"]).otherwise(
            prev_watermarks["returns"]
        )
        with cached(batch_df):
            watermarks, has_late_rows = _compute_watermarks(
                batch_df, prev_watermarks, delay_micros
            )
            active_df = target.read(PENDING).unionByName(batch_df.filter(~is_late))
            return_cutoff = watermarks["invoices"] - _WAIT_MICROS
            invoice_cutoff = min(return_cutoff, watermarks["returns"]) - _WAIT_MICROS
            is_pending = posted >= when(_is_invoice(), invoice_cutoff).otherwise(
                return_cutoff
            )
            outputs = [
                (
                    SETTLED,
                    _match_returns_to_invoices(
                        active_df.filter(_is_invoice() | ~is_pending)
                    ),
                ),
                (PENDING, active_df.filter(is_pending)),
                (ARCHIVE, active_df.filter(~is_pending)),
            ]
            if has_late_rows:
                outputs.append((LATE, batch_df.filter(is_late)))
            written = target.write_all(outputs)
        target.commit(
            written,
            target.folders(PENDING),
            {**metadata, "complete_before": watermarks},
        )

    posted_micros = epoch_micros("posted_at").alias("posted")
    events = (
        movements.filter(is_return())
        .select(*_ITEM_SCHEMA, posted_micros)
        .unionByName(
            invoices.select(*INVOICE_KEY, "invoice_no", posted_micros),
            allowMissingColumns=True,
        )
    )
    return start_stream(events, SETTLED.name, target, process_batch, options)


def read_return_matches(target: TableSet) -> DataFrame:
    """Read all returns, matching those not yet in `SETTLED` to the invoices received so far."""
    matches = target.read(SETTLED).unionByName(
        _match_returns_to_invoices(target.read(PENDING))
    )
    if not target.folders(LATE):
        return matches
    late_df = target.read(LATE)
    on_time_df = target.read(ARCHIVE).unionByName(target.read(PENDING))
    unaffected_df = skew_aware_join(
        matches, late_df.select(*INVOICE_KEY).distinct(), INVOICE_KEY, "anti"
    )
    affected_df = late_df.unionByName(
        skew_aware_semi_join(on_time_df, late_df, INVOICE_KEY)
    )
    return unaffected_df.unionByName(_match_returns_to_invoices(affected_df))


def _is_invoice() -> Column:
    return isnull("qty_milli")


def _compute_watermarks(
    batch_df: DataFrame, prev_watermarks: Mapping[str, int], delay_micros: int
) -> tuple[dict[str, int], bool]:
    """Return the updated watermark for each stream and whether the batch has late rows."""
    watermarks = dict(prev_watermarks)
    has_late_rows = False
    stream = when(_is_invoice(), "invoices").otherwise("returns")
    for name, min_posted, max_posted in (
        batch_df.groupBy(stream).agg(F.min("posted"), F.max("posted")).collect()
    ):
        has_late_rows |= min_posted < prev_watermarks[name]
        watermarks[name] = max(prev_watermarks[name], max_posted - delay_micros)
    return watermarks, has_late_rows


def _match_returns_to_invoices(df: DataFrame) -> DataFrame:
    returns = df.filter(~_is_invoice())
    # Prefilter to avoid skew: Spark cannot split the right side of a left join, and invoices
    # unrelated to a return all share join key 0.
    invoices = skew_aware_semi_join(df.filter(_is_invoice()), returns, INVOICE_KEY)
    returns = returns.alias("r")
    invoices = invoices.alias("i")
    key_conditions = [col(f"r.{key}") == col(f"i.{key}") for key in INVOICE_KEY]
    within_window = F.abs(col("i.posted") - col("r.posted")) <= _WAIT_MICROS
    return returns.join(invoices, [*key_conditions, within_window], "left").selectExpr(
        *(f"r.{name}" for name in (*LINE_KEY, "qty_milli")),
        "i.posted IS NOT NULL AS matched",
        "i.invoice_no",
        "(i.posted - r.posted) div 1000000 AS wait_seconds",
    )
