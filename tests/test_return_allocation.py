from collections import Counter, defaultdict, deque

import pytest

from ledgersync.audits.queries import return_fifo_allocation
from ledgersync.sql import load_statement
from tests.compare import to_multiset, connect_duckdb


def reference_fifo_allocation(daily_totals) -> Counter:
    allocations = Counter()
    open_lots = defaultdict(deque)
    for client_id, product_code, day, purchased_qty, returned_qty in sorted(
        daily_totals
    ):
        lots = open_lots[client_id, product_code]
        if purchased_qty:
            lots.append([day, purchased_qty])
        while returned_qty and lots:
            allocated_qty = min(returned_qty, lots[0][1])
            allocations[client_id, product_code, day, lots[0][0], allocated_qty] += 1
            returned_qty -= allocated_qty
            lots[0][1] -= allocated_qty
            if not lots[0][1]:
                lots.popleft()
        if returned_qty:
            allocations[client_id, product_code, day, None, returned_qty] += 1
    return allocations


@pytest.mark.parametrize("tables", ["odd_folder", "sample_folder"])
def test_fifo_allocation_matches_reference_implementation(spark, request, tables):
    folder = request.getfixturevalue(tables)
    daily_totals = connect_duckdb(folder).sql(f"""SELECT client_id, product_code, day,
                   sum(greatest(qty_milli, 0)), -sum(least(qty_milli, 0))
            FROM ({load_statement("decoded_movements")})
            WHERE client_id IS NOT NULL AND product_code IS NOT NULL AND day IS NOT NULL
            GROUP BY ALL""")
    assert to_multiset(
        return_fifo_allocation(spark, folder)
    ) == reference_fifo_allocation(daily_totals.fetchall())
