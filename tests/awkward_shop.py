"""A small shop dataset in which nearly every row is an edge case.

All names, addresses and corrupted values are synthetic. Values are sampled from short lists so
that ties, duplicates and hot keys are common.
"""

from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import write_shop

NAN, INFINITY = float("nan"), float("inf")
BIGGEST, SMALLEST = 2**63 - 1, -(2**63)

NAMES = [
    "Ann Lee",
    " ANN LEE ",
    "ann lee\t",
    "Änn Lée",
    "ÄNN LÉE",
    'Bo "B", Kim',
    "",
    " ",
    None,
]
EMAILS = ["a@example.com", "a@example.com", "A@example.com", " a@example.com", "", None]
CITIES = [
    "Oslo",
    "oslo",
    "Oslo ",
    "Oslo\u00a0",
    "Århus",
    "ÅRHUS",
    "😀",
    "\uffff",
    "",
    "  ",
    None,
]
CATEGORIES = ["Office", "office ", "TOTAL", "Bath, Bed", "Café", "CAFÉ", "", " ", None]
TITLES = [
    "Pen",
    ' 12" \\ rule ',
    "two\nlines",
    "dos\r\nline",
    "cr\r",
    "#1",
    '""',
    "",
    None,
]
STATUSES = ["Completed"] * 9 + [
    "Cancelled",
    "Refunded",
    "Pending",
    "completed",
    "",
    None,
]
FEED_STATUSES = ["Pending"] * 4 + [
    "Completed",
    "Completed",
    "Refunded",
    "Pending ",
    "",
    None,
]
VALID_DATES = (
    "2023-01-31 2023-02-01 2023-05-31 2023-06-01 2023-07-01 2023-08-01 2023-12-31 2024-01-01 "
    "2024-02-29 2024-05-30 2025-09-30 2025-10-01 2025-12-31 2026-01-01 9999-12-31"
).split()
INVALID_DATES = [
    "2023-02-29",
    "0000-01-01",
    "2024-7-4",
    "2024-01-01 ",
    "2024-01-01\n",
    "2024",
    "",
    None,
]
DATES = [*VALID_DATES * 3, *INVALID_DATES, "01/02/2024", "31/02/2024"]
PRICES = [
    10.0,
    10.0,
    10.01,
    10.02,
    100.01,
    0.125,
    -0.125,
    1.005,
    0.004,
    -0.004,
    0.0,
    -0.0,
    -5.0,
]
EDGE_CASE_PRICES = [
    *PRICES * 2,
    12345.67,
    1e10,
    9999999999.995,
    NAN,
    INFINITY,
    -INFINITY,
    None,
]
QUANTITIES = [1, 1, 1, 1, 2, 2, 2, 3, 0, -1, 90, None]
RAW_LINES = [
    *(
        "order_item_id,order_id",
        " order_item_id ",
        "ORDER_ITEM_ID,1,1,1,1",
        "",
        "   ",
        "\t",
        None,
    ),
    *(
        "9001,1,1,1,1.5",
        "9001,2,2,2,2",
        " 9002 , , , , ",
        ",1,1,1,1",
        ",,,,",
        "1,1,1,1,1",
    ),
    *(
        "9003,1,1,2147483648,1",
        "9003,1,1,-2147483648,-9999999999.99",
        "9004,1,1,1,10000000000",
    ),
    *(
        "9223372036854775808,1,1,1,1",
        "-0009005,-0,1,1,-0.0",
        "9006,1,1,1,1.",
        "9006,1,1,1,.5",
    ),
    *(
        "9006,1,1,1,1.234",
        "+9006,1,1,1,1",
        "9006,1,1,1,1e2",
        "9006,1,1,1.0,1",
        "9006,1,1,1,1\n",
    ),
    *(
        "9006,1,1,1",
        "9006,1,1,1,1,",
        "9006;1;1;1;1",
        "٩,1,1,1,1",
        "9006,\t1,1,1,1",
        "9 6,1,1,1,1",
    ),
    *("9006,-,1,1,1", "9006,1,1,1,NaN", "1,2,3,4,5" * 500, "9006,1,1,1,1"),
]


def make_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows, keyed by table, for `make_shop` or `write_shop`."""
    rng = Random(seed)

    def generate_rows(keys, *columns):
        rows = [(key, *(rng.choice(values) for values in columns)) for key in keys]
        return rng.sample(rows, len(rows))

    def generate_timestamps(start, step, count):
        return [start + step * index for index in range(count)] + [None]

    customer_ids = [SMALLEST, -3, *range(40), BIGGEST]
    product_ids = [-1, *range(14), BIGGEST]
    customer_fks = [*customer_ids, *[5] * 20, 777, 777, 777, None, None, None, None]
    product_fks = [*product_ids, *[2] * 8, 888, None]
    orders = generate_rows(range(240), customer_fks, DATES, STATUSES)
    lines = generate_rows(
        range(600),
        [*range(5, 250), *[9] * 90, None],
        product_fks,
        QUANTITIES,
        EDGE_CASE_PRICES,
    )

    # Two orders with identical lines, one that duplicates a different line, and boundary amounts.
    orders += [
        (order_id, 1, "2023-07-01", "Completed") for order_id in (300, 301, 302, 303)
    ]
    base_lines = [(None, 2, 10.0), (2, None, 10.0), (2, None, 10.0)]
    lines_by_order = {
        300: base_lines,
        301: base_lines[::-1],
        302: base_lines[:2] + base_lines[:1],
    }
    for order_id, rows in lines_by_order.items():
        lines += [
            (order_id * 10 + index, order_id, *row) for index, row in enumerate(rows)
        ]
    lines += [
        (BIGGEST, 303, 3, 2**31 - 1, 9999999999.99),
        (SMALLEST, 303, 3, -(2**31), 0.01),
    ]
    orders.append((304, 1, "2023-08-01", "Completed"))
    lines.append((3040, 304, 3, 1, 10.0))

    customers = generate_rows(customer_ids, NAMES, EMAILS, CITIES, DATES)
    staging = generate_rows(
        [*range(30, 50), 31, 45, None, None], NAMES, EMAILS, CITIES, DATES
    )
    change_times = generate_timestamps(datetime(2026, 1, 1), timedelta(hours=12), 16)
    log_times = generate_timestamps(datetime(2026, 1, 1, 1), timedelta(hours=12), 16)[
        :-1
    ]
    changed_order_ids = [*range(215, 260), *[9] * 20, None]
    delete_flags = [False] * 6 + [True, None]
    feed = generate_rows(
        range(200),
        changed_order_ids,
        customer_fks,
        DATES,
        FEED_STATUSES,
        delete_flags,
        change_times,
        log_times,
    )
    price_change_times = generate_timestamps(
        datetime(2023, 5, 30, 12), timedelta(hours=12), 7
    )
    price_log = generate_rows(
        range(120),
        product_fks,
        [10.0, 10.0, 10.004, 11.0, -1.0, NAN, None],
        price_change_times,
    )
    return {
        "customers": customers,
        "products": generate_rows(product_ids, TITLES, CATEGORIES, EDGE_CASE_PRICES),
        "orders": orders,
        "lines": lines,
        "staging": staging + staging[:5] + customers[:8],
        "feed": feed + feed[:30],
        "uploads": [(index, "till.csv", raw) for index, raw in enumerate(RAW_LINES)],
        "price_log": price_log + price_log[:15],
    }


def write_edge_case_tables(
    spark, output_dir, empty: bool = False, seed: int = 7
) -> str:
    """Write the raw shop tables, plus wholesale tables for the configured rules, to `output_dir`."""
    write_shop(spark, output_dir, **({} if empty else make_edge_case_rows(seed)))
    earlier_date = datetime(2020, 1, 1)
    later_date = datetime(2020, 1, 2)
    wholesale_tables = {
        "customer": {
            "c_custkey": [1, 2, 3],
            "c_name": ["", None, "c"],
            "c_acctbal": [NAN, -1, None],
        },
        "part": {"p_partkey": [1]},
        "orders": {
            "o_orderkey": [1, 2, 3],
            "o_custkey": [1, 9, None],
            "o_orderdate": [later_date, None, earlier_date],
        },
        "lineitem": {
            "l_orderkey": [1, 1, 2, 3, 9, 9],
            "l_partkey": [1, 1, None, 7, 1, 1],
            "l_linenumber": [1, 1, 1, 1, None, None],
            "l_quantity": [-1, -1, NAN, 0, None, 1],
            "l_shipdate": [
                earlier_date,
                earlier_date,
                earlier_date,
                earlier_date,
                None,
                later_date,
            ],
        },
    }
    for name, columns in wholesale_tables.items():
        table = pa.table(columns)
        pq.write_table(
            table.slice(0, 0) if empty else table, f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
