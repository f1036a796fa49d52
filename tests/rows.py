"""Small hand-built feed rows for the tests.

All rows are made up for the tests; addresses use reserved example domains.
"""

from __future__ import annotations

import datetime as dt

from demandlens.sources import schemas

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def tracking_rows(rows):
    """(event_id, sec, experiment, visit_id, kind, product_id, email, delta) -> tracking tuples."""
    return [(e, at(s), x, v, k, p, m, d) for e, s, x, v, k, p, m, d in rows]


# The funnel case: steps, a click then a submission, a double click, a tie in ts
# broken by id, a submission without a click, a visit with only a view, plus a
# redelivered copy, a row without a visit and a miscased kind.
FUNNEL = tracking_rows([
    (1, 0, "exp0", "v1", "quantity_step", None, None, -1),
    (2, 1, "exp0", "v1", "quantity_step", None, None, 1),
    (3, 2, "exp0", "v1", "quantity_step", None, None, 1),
    (4, 3, "exp0", "v1", "quantity_step", None, None, -1),
    (5, 4, "exp0", "v1", "buy_click", "p1", None, None),
    (6, 9, "exp0", "v1", "email_submission", None, "a@example.com", None),
    (6, 9, "exp0", "v1", "email_submission", None, "a@example.com", None),
    (7, 10, "exp0", "v2", "buy_click", "p1", None, None),
    (8, 10, "exp0", "v2", "buy_click", "p1", None, None),
    (9, 20, "exp0", "v3", "buy_click", "p2", None, None),
    (10, 25, "exp0", "v3", "email_submission", None, "a@example.com", None),
    (11, 25, "exp0", "v3", "buy_click", "p2", None, None),
    (12, 30, "exp0", "v4", "email_submission", None, "b@example.com", None),
    (13, 40, "exp0", "v5", "view", None, None, None),
    (14, 50, "exp0", None, "buy_click", "p3", None, None),
    (15, 60, "exp0", "v6", "BUY_CLICK", "p3", None, None),
])


def tracking_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TRACKING)
