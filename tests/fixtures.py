"""Small tables built by the tests: the sample seed of the sales table and odd edge rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dealflow.schemas import ACCOUNTS, DEAL_INSERTS, DEALS, PRODUCTS

# Deals made up for the tests. SEED_DAY's trailing month begins on 2024-06-15, the day of one deal.
SEED_DAY = dt.date(2024, 7, 15)
SEED = """\
101,Kelda,North,7310.50,2024-06-14,Closed
102,Kelda,North,1250,2024-06-15,Open
103,Ostrin,Harbour,640.25,2024-07-01,Closed
104,Ostrin,South,9900,2024-05-30,Closed
105,Vamp,South,415,2024-07-09,Open
106,Vamp,Inland,3380,2024-06-28,Closed
107,Kelda,Harbour,2075.75,2024-07-15,Open
108,Kelda,South,5120,2024-06-21,Closed
109,Vamp,Inland,88,2024-04-02,Open
110,Kelda,South,730,2024-07-02,Open
111,Ostrin,Harbour,1999.99,2024-07-03,Closed"""

# Odd rows: a null status, a null amount, a lower-case status, a quoted product,
# a null region and product, and a repeated id.
EDGE = """\
1,prod1,X,10,2025-02-28,Closed
2,prod1,X,5,2025-02-27,
3,prod1,X,,2025-03-31,Open
3,O'Neil,X,2,2025-12-31,closed
5,prod2,Y,,,Closed
6,,,1,2025-03-01,Open"""


def _rows(text: str):
    out = []
    for line in text.splitlines():
        sid, product, region, amount, date, status = line.split(",")
        out.append((int(sid), product or None, region or None, Decimal(amount) if amount else None,
                    "Filler", "Customer", dt.date.fromisoformat(date) if date else None, status or None))
    return out


def seed_totals(*keys, since=None, product=None):
    """Totals of the seed worked out in plain Python: (keys..., total, count, closed, open), largest total first."""
    place, out = {"product": 1, "region": 2}, {}
    for row in _rows(SEED):
        if (since is None or row[6] >= since) and product in (None, row[1]):
            held = out.setdefault(tuple(row[place[k]] for k in keys), [Decimal(0), 0, Decimal(0), Decimal(0)])
            held[0] += row[3]
            held[1] += 1
            held[2 if row[7] == "Closed" else 3] += row[3]
    return sorted((key + tuple(held) for key, held in out.items()), key=lambda r: -r[len(keys)])


def seed_deals(spark):
    return spark.createDataFrame(_rows(SEED), DEALS)


def edge_deals(spark):
    return spark.createDataFrame(_rows(EDGE), DEALS)


def deals_of(spark, rows):
    return spark.createDataFrame(rows, DEALS)


def empty(spark, schema=DEALS):
    return spark.createDataFrame([], schema)


def products_of(spark, rows):
    return spark.createDataFrame(rows, PRODUCTS)


def accounts_of(spark, rows):
    return spark.createDataFrame(rows, ACCOUNTS)


UTC = dt.timezone.utc


def inserts_of(spark, rows):
    """Rows: (batch_id, row_no, loaded_at, sale_id, product, region, amount, stage, customer, date, status)."""
    return spark.createDataFrame(rows, DEAL_INSERTS)
