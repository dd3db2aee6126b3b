"""Price periods written by hand, loaded at once and one fetch at a time."""

import datetime as dt
import itertools

from triplake.operators.price_history import PriceHistory

SCHEMA = "id long, price double, day int, fetch_id long, position int"
SEEN = [
    (1, 12.0, 1, 10, 0), (1, 12.0, 2, 11, 0), (1, 15.0, 3, 12, 0), (1, 12.0, 4, 13, 0),
    (2, 5.0, 2, 11, 1), (2, 6.0, 2, 11, 2), (2, 9.0, 2, 9, 7),  # of one time, the last place in the highest fetch counts
    (3, None, 1, 10, 3), (None, 4.0, 1, 10, 4),
]
PERIODS = {(1, 12.0, 1, 3), (1, 15.0, 3, 4), (1, 12.0, 4, None), (2, 6.0, 2, None)}


def load(spark, path, parts):
    history = PriceHistory(spark, path)
    for rows in parts:
        history.add(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "timestamp_ntz'2019-01-01 00:00:00' + make_dt_interval(day) as fetched_at"))
    day = lambda t: t and (t - dt.datetime(2019, 1, 1)).days
    got = [(r.product_id, r.price, day(r.valid_from), day(r.valid_to)) for r in history.read().collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_any_order_gives_the_same_periods(spark, scratch):
    fetches = [list(rows) for _, rows in itertools.groupby(sorted(SEEN, key=lambda r: r[3]), key=lambda r: r[3])]
    assert load(spark, f"{scratch}/whole", [SEEN]) == PERIODS
    assert load(spark, f"{scratch}/backwards", [*fetches[::-1], fetches[2]]) == PERIODS


def test_no_products(spark, scratch):
    assert load(spark, f"{scratch}/none", [[]]) == set()
