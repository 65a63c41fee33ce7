"""Saved definitions shipped with the library, each a SELECT plus its declared
column list, the same shape users store in a definition folder.

Each one exercises a query category that saved definitions rely on: joins with
aggregation, grouping sets, ranking windows, range predicates and set
difference. All of them are plain Spark SQL so Catalyst plans them. The framed
window of the moving spend runs as ``operators.windows.running_mean``, which
stays balanced when one customer holds a large share of the orders.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def saved_sql(name: str, **params: object) -> str:
    """Text of a saved SELECT, with integer parameters filled in."""
    text = (_SQL_DIR / f"{name}.sql").read_text()
    for key, value in params.items():
        text = text.replace("{" + key + "}", str(int(value)))
    return text


# Declared column lists of the saved definitions.
REVENUE_BY_NATION_DDL = "nation string,\norders bigint,\nrevenue decimal(18,2)\n"
NATION_REVENUE_ROLLUP_DDL = "r_name string,\nn_name string,\nlevel int,\norders bigint,\nrevenue decimal(18,2)\n"
TOP_CUSTOMERS_PER_SEGMENT_DDL = "segment string,\nrank int,\nc_custkey bigint,\nc_acctbal double\n"
LATE_SHIPMENT_SHARE_DDL = "o_orderpriority string,\nlines bigint,\nlate_lines bigint,\nlate_share double\n"
CUSTOMER_MOVING_SPEND_DDL = "o_orderkey bigint,\no_custkey bigint,\norder_seq int,\nmoving_avg double\n"
LAPSED_CUSTOMERS_DDL = "c_custkey bigint,\nc_name string\n"
ORDER_MIX_CUBE_DDL = (
    "order_year int,\npriority string,\nsegment string,\nall_years boolean,\nall_priorities boolean,\n"
    "all_segments boolean,\norders bigint,\nrevenue decimal(18,2)\n"
)
LASTING_SUPPLY_PAIRS_DDL = "o_custkey bigint,\nl_suppkey bigint\n"
CUSTOMER_SPEND_DDL = "custkey bigint,\norders bigint,\nspend decimal(18,2)\n"
SEGMENT_SPEND_DDL = "segment string,\ncustomers bigint,\norders bigint,\nspend decimal(18,2)\n"
EVENT_SESSIONS_DDL = "user_id bigint,\nsession bigint,\nstarted_at timestamp_ntz,\nended_at timestamp_ntz,\nevents bigint\n"
CONFORM_ORDERS_DDL = "order_id bigint,\ncustomer string,\namount decimal(18,2),\nday date\n"
