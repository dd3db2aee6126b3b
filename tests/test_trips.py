import datetime as dt

from pyspark.sql import functions as F

from triplake.operators import quality, reports, trips
from triplake.schemas import STAGED_COLUMNS, STAGED_NAMES, SURVIVOR_ORDER, TRIP_KEY

STAGED_DDL = ", ".join(f"{n} {t}" for n, t in STAGED_COLUMNS)
T0 = dt.datetime(2020, 1, 1, 10, 0, 0)
T1 = dt.datetime(2020, 1, 1, 10, 15, 0)


def staged_row(**kw):
    base = dict(
        vendor_id=1, ratecode_id=1, pickup_location_id=161, dropoff_location_id=236, service_type="Yellow",
        payment_type=1, trip_type=1, pickup_datetime=T0, dropoff_datetime=T1, passenger_count=1,
        trip_distance=2.5, store_and_forward_flag="N", fare_amount=12.0, extra=0.5, mta_tax=0.5,
        tip_amount=2.0, tolls_amount=0.0, ehail_fee=None, improvement_surcharge=0.3,
        congestion_surcharge=2.5, total_amount=17.8,
    )
    base.update(kw)
    return tuple(base[c] for c in STAGED_NAMES)


def brute_force_dedup(rows):
    """Sort each key group in Python by the survivor order (None first) and keep the first."""
    idx = {c: i for i, c in enumerate(STAGED_NAMES)}
    groups = {}
    for r in rows:
        k = tuple(r[idx[c]] for c in ["service_type"] + TRIP_KEY)
        groups.setdefault(k, []).append(r)

    def order(r):
        return tuple((r[idx[c]] is not None, r[idx[c]] if r[idx[c]] is not None else 0) for c in SURVIVOR_ORDER)

    return sorted((min(g, key=order) for g in groups.values()), key=nulls_last)


def nulls_last(r):
    return tuple((x is None, str(x)) for x in r)


def test_dedup_by_key_survivors(spark):
    rows = [staged_row() for _ in range(45)]  # one trip repeated 45 times
    rows.append(staged_row(pickup_location_id=74, fare_amount=-12.0, total_amount=-17.8))  # refund
    rows.append(staged_row(pickup_location_id=74))  # its charge
    rows.append(staged_row(vendor_id=None, ratecode_id=None, payment_type=None))  # null keys group together
    rows.append(staged_row(vendor_id=None, ratecode_id=None, payment_type=2))
    df = spark.createDataFrame(rows, STAGED_DDL).repartition(7)
    got = sorted((tuple(r) for r in trips.dedup_by_key(df).collect()), key=nulls_last)
    assert got == brute_force_dedup(rows)
    assert len(got) == 3
    refund = [r for r in got if r[2] == 74][0]
    assert refund[STAGED_NAMES.index("fare_amount")] == -12.0


def test_dedup_by_key_plans_partial_aggregation(spark):
    df = spark.createDataFrame([staged_row()], STAGED_DDL)
    plan = trips.dedup_by_key(df)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert "Window" not in plan


def test_fact_keeps_unmatched_ids_with_null_names(spark):
    zones = spark.createDataFrame([(1, "Terminal Isle", "Westgate", "Airport"), (2, "N/A", "NA ", None)],
                                  "location_id int, borough string, zone string, service_zone string")
    enriched = spark.createDataFrame([(1, 2), (3, None)], "pickup_location_id int, dropoff_location_id int")
    got = sorted(trips.fact_trips(enriched, zones).collect(), key=lambda r: r.pickup_location_id)
    assert got[0].pickup_zone == "Westgate" and got[0].dropoff_zone == "NA " and got[0].dropoff_borough == "N/A"
    assert got[1].pickup_zone is None and got[1].dropoff_zone is None


def test_zone_report_merges_unknown_zone(spark):
    fact = spark.createDataFrame(
        [(None, T0, "Green", 1.0), ("Unknown Zone", T0, "Green", 2.0), ("A", T0, "Green", None)],
        "pickup_zone string, pickup_datetime timestamp_ntz, service_type string, fare_amount double",
    )
    for c in ["extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
              "passenger_count", "trip_distance"]:
        fact = fact.withColumn(c, F.lit(None).cast("double"))
    got = {r.pickup_zone: r for r in reports.monthly_zone_revenue(fact).collect()}
    assert got["Unknown Zone"].total_monthly_trips == 2 and got["Unknown Zone"].revenue_monthly_fare == 3.0
    assert got["A"].revenue_monthly_fare is None and got["A"].revenue_monthly_total_amount is None


def test_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b"), (7, "b")], "x bigint, y string")
    assert quality.check_not_null(df, "x").count() == 1
    assert {(r.value, r.rows) for r in quality.check_unique(df, "x").collect()} == {(1, 2)}
    assert {(r.value, r.rows) for r in quality.check_accepted_values(df, "x", [1, 2]).collect()} == {(7, 1)}
    assert {(r.x, r.y, r.rows) for r in quality.check_unique_combination(df, ["x", "y"]).collect()} == {(1, "a", 2)}
    suite = [quality.Check("t", "not_null", ("x",)), quality.Check("t", "unique", ("y",)),
             quality.Check("t", "accepted_values", ("x",), (1, 2)),
             quality.Check("t", "unique_combination_of_columns", ("x", "y"))]
    res = {(r.test, r.columns): r.failures for r in quality.run_checks(spark, {"t": df}, suite).collect()}
    assert res == {("not_null", "x"): 1, ("unique", "y"): 2, ("accepted_values", "x"): 1,
                   ("unique_combination_of_columns", "x,y"): 1}


def test_suite_declares_55_tests():
    from triplake.plans.models import data_test_suite

    suite = data_test_suite()
    assert len(suite) == 55
    kinds = {}
    for c in suite:
        kinds[c.kind] = kinds.get(c.kind, 0) + 1
    assert kinds == {"not_null": 35, "unique": 8, "accepted_values": 11, "unique_combination_of_columns": 1}
    assert len({(c.model, c.kind, c.columns) for c in suite}) == 55


def test_rebuilding_without_full_refresh_keeps_counts(spark, tiny, scratch):
    from triplake.plans.models import build_models, lake_sources

    first, _ = build_models(spark, lake_sources(spark, tiny), scratch, full_refresh=True)
    second, frames = build_models(spark, lake_sources(spark, tiny), scratch, full_refresh=False)
    assert first == second
    assert frames["fct_trips"].count() == first["fct_trips"]


def test_head_then_sort_is_not_the_earliest_rows(spark):
    from triplake.operators.preview import head_sorted, preview

    rows = [(1, T1), (2, T0), (3, T1 + dt.timedelta(hours=1)), (4, T0 - dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "line_no bigint, pickup timestamp_ntz")
    got = [(r.position, r.line_no) for r in head_sorted(df, 3, "line_no", "pickup").collect()]
    assert sorted(got) == [(1, 2), (2, 1), (3, 3)]  # line 4, the earliest trip, arrives too late
    top = [(r.position, r.line_no) for r in preview(df, 2, ["pickup"]).collect()]
    assert sorted(top) == [(1, 4), (2, 2)]
