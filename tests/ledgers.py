"""Small ledgers built by the tests: the seed data and an edge-case ledger.

All names, titles and passwords here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from tillbook.sources import ledger_from_rows

T0 = dt.datetime(2024, 1, 15, 12, 0, 0)


def seed_ledger(spark):
    return ledger_from_rows(
        spark,
        users=[(1, "maple_finch", "pw-1", T0)],
        budgets=[(1, 1, "Lakeside fund", D("0.00"))],
        categories=[(1, 1, "Heating", D("200")), (2, 1, "Studio", D("850")), (3, 1, "Upkeep", D("265"))],
        expenses=[
            (1, 1, "pellets", D("65"), T0), (2, 1, "boiler check", D("44.65"), T0),
            (3, 2, "studio, June", D("850"), T0), (4, 3, "gate repair", D("44.44"), T0),
            (5, 3, "roof tiles", D("87.73"), T0), (6, 3, "light bulbs", D("7.99"), T0),
            (7, 3, "paint", D("14.99"), T0), (8, 3, "gutter work", D("72.41"), T0),
        ],
    )


def edge_ledger(spark):
    return ledger_from_rows(
        spark,
        users=[(1, "axb", "p1", T0), (2, "a_b", "p2", T0), (3, "solo", "p3", None), (4, "level", "p4", T0)],
        budgets=[(1, 1, "Home", D("500.00")), (2, 2, "Trip", D("100.00")), (3, 3, "Empty", D("75.00")),
                 (4, 4, "Level", D("40.00"))],
        categories=[(1, 1, "Food", D("100.00")), (2, 1, "Unused", D("50.00")), (3, 2, "Hotel", D("80.00")),
                    (4, 4, "Fuel", D("40.00"))],
        expenses=[
            (1, 1, "a", D("30.00"), dt.datetime(2023, 12, 31, 23, 59, 59, 900000)),
            (2, 1, "b", D("90.00"), dt.datetime(2024, 1, 1, 0, 0, 1)),
            (3, 1, "refund", D("-10.00"), None),
            (4, 3, "c", D("20.00"), dt.datetime(2024, 3, 10, 2, 30)),
            (5, 3, "d", D("20.00"), dt.datetime(2024, 3, 10, 2, 30)),
        ],
        deposits=[
            (1, 1, D("600.00"), T0), (2, 1, D("-100.00"), T0), (3, 2, D("100.00"), T0),
            (4, 2, D("0.00"), T0), (5, 3, D("75.00"), T0), (6, 4, D("40.00"), T0),
        ],
    )
