from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import arrays, text


def test_parse_int_and_sentinel(spark):
    df = spark.createDataFrame(
        [(" 12 ",), ("19??",), ("4.7",), ("12,500,000",), ("3500000000",), ("NA",), (None,), ("2OO1",)], "v string"
    )
    got = [r[0] for r in df.select(text.int_or_sentinel("v")).collect()]
    assert got == [12, None, None, None, None, 0, None, None]


def test_flag_only_zero_and_one(spark):
    df = spark.createDataFrame([("1",), ("0",), ("true",), (None,), (" 1",)], "v string")
    assert [r[0] for r in df.select(text.flag("v")).collect()] == [True, False, None, None, None]


def test_mask_keep_last_examples(spark):
    df = spark.createDataFrame([("patient-number",), ("ab",), ("a",), ("",), (None,), ("héllo",)], "v string")
    got = [r[0] for r in df.select(text.mask_keep_last("v")).collect()]
    assert got == ["************er", "ab", "a", "", None, "***lo"]


def test_stored_mask_function_agrees(spark):
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION mask_probe(x STRING) RETURNS STRING RETURN {text.MASK_KEEP_LAST_SQL}")
    df = spark.createDataFrame([("patient-number",), ("ab",), ("x",), (None,)], "v string")
    a = df.select(text.mask_keep_last("v")).collect()
    b = df.selectExpr("mask_probe(v)").collect()
    assert [r[0] for r in a] == [r[0] for r in b]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=8))
def test_mask_and_sanitize_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(
        "v",
        text.mask_keep_last("v").alias("m"),
        text.sanitize_identifier("v").alias("s"),
        text.sanitize_identifier(text.sanitize_identifier("v")).alias("s2"),
    ).collect()
    for r in out:
        assert F is not None
        assert len(r.m) == len(r.v) and r.m.endswith(r.v[-2:] if len(r.v) >= 2 else r.v)
        assert len(r.s) == len(r.v) and r.s == r.s2


ITEM = "struct<item_id:string,item_name:string,item_revenue_in_usd:double>"


def _baskets(spark):
    rows = [
        (1, [("M_A_K", "King Mattress", 19.99), ("M_B_K", "Deluxe King Mattress ", -5.5)]),
        (2, [("M_C_k", "Twin Mattress", None), None, ("P_D_S", "Soft Pillow", 3e9)]),
        (3, []),
        (4, None),
        (5, [("X_E_K", None, 1.0)]),
    ]
    return spark.createDataFrame(rows, f"order_id long, items array<{ITEM}>")


def test_array_functions_edge_cases(spark):
    df = _baskets(spark).select(
        "order_id",
        F.size(arrays.keep_where_suffix("items", "item_id", "K")).alias("kings"),
        arrays.any_suffix("items", "item_name", "Mattress").alias("mattress"),
        arrays.any_suffix("items", "item_name", "Pillow").alias("pillow"),
        arrays.cents_of("items", "item_revenue_in_usd").alias("cents"),
        arrays.count_and_mean("items", "item_revenue_in_usd").alias("f"),
    )
    r = {x.order_id: x for x in df.collect()}
    assert r[1].kings == 2 and r[1].mattress is True and r[1].pillow is False
    assert r[1].cents == [1998, -550] and r[1].f.n == 2
    assert r[2].kings == 0 and r[2].mattress is True and r[2].pillow is True
    assert r[2].cents == [None, None, None] and r[2].f.n == 1
    assert r[3].mattress is False and r[3].cents == [] and r[3].f.n == 0 and r[3].f.mean is None
    assert r[4].mattress is None and r[4].cents is None and r[4].f is None
    assert r[5].mattress is None and r[5].kings == 1
