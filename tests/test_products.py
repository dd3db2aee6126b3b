from triplake.functions.json_values import array_elements
from triplake.plans import products

# Made-up catalogue pages: exact number texts, a repeated key, null and missing keys, and three invalid bodies.
PAGES = [
    (1, '{"products": [{"id": 7, "brand": " Acme ", "price": 12.50, "title": 3},'
        ' {"brand": null, "price": 12345678.9}, {"price": "5", "price": 1e3}, null], "total": 4}\n'),
    (2, '{"products": [{"id": 1}]} trailing'),
    (3, '{"products": [{"id": 1'),
    (4, None),
    (5, '{"products": [{"brand": {"a": [1.0, "x"]}, "price": NaN}]}'),
    (6, '{"products": [{"brand": {"a": [1.0, "x"]}, "price": true}]}'),
]


def pages(spark):
    return spark.createDataFrame(PAGES, "fetch_id bigint, body string")


def test_kept_fields_have_exact_text(spark):
    got = sorted(map(tuple, products.keep_fields(pages(spark), ["brand", "price"]).collect()), key=lambda r: r[:2])
    assert got == [
        (1, 0, " Acme ", "12.50"),
        (1, 1, None, "12345678.9"),
        (1, 2, "N/A", "1e3"),
        (1, 3, "N/A", "N/A"),
        (6, 0, '{"a":[1.0,"x"]}', "true"),
    ]


def test_typed_products(spark):
    got = sorted(map(tuple, products.read_products(pages(spark)).collect()), key=lambda r: r[:2])
    assert got == [
        (1, 0, 7, None, None, " Acme ", 12.5),
        (1, 1, None, None, None, None, 12345678.9),
        (1, 2, None, None, None, None, 1000.0),
        (1, 3, None, None, None, None, None),
        (6, 0, None, None, None, None, None),
    ]


def test_brand_report_groups_missing_and_null_apart(spark, scratch):
    pages(spark).write.parquet(f"{scratch}/product_feeds.parquet")
    got = [tuple(r) for r in products.product_brand_report(spark, scratch).collect()]
    assert got == [(None, 12345678.9), ("N/A", 1000.0), (" Acme ", 12.5), ('{"a":[1.0,"x"]}', None)]


def test_pages_are_not_parsed_by_the_thousand(spark):
    plan = products.keep_fields(pages(spark), ["brand"])._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan  # an Arrow batch holds thousands of pages


def test_only_chosen_fields_leave_a_page():
    body = '{"products": [{"id": 7, "reviews": ["long"], "price": 1.50}, {"reviews": []}, 3]}'
    assert array_elements(body, "products", frozenset({"id", "price"})) == [{"id": ("number", "7"), "price": ("number", "1.50")}, {}, {}]
