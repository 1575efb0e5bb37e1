"""Tests for column functions. All email addresses, URLs with credentials and malformed inputs are synthetic."""

import json
import random
import time
import weakref
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martkeeper.functions import json_items, shop_html, text, times
from martkeeper.functions.python_udf import apply_parser_udf
from martkeeper.functions.shop_html import listing_fields, product_fields
from tests.support import plain, table


def applied(spark, function, values, data_type="string") -> list:
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [plain(result) for (result,) in df.select(function("value")).collect()]


def assert_function_outputs(spark, function, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, applied(spark, function, cases, data_type))) == cases


def test_parse_price_accepts_only_decimal_numbers(spark):
    valid_cases = {
        " 1095.7 ": 1095.7,
        "\t9.5\n": 9.5,
        "12 ": 12.0,
        "-.5": -0.5,
        "+3.": 3.0,
        "1E3": 1000.0,
    }
    invalid_cases = dict.fromkeys(
        ["1 095", "9,50", "on request", "", "1d", "NaN", "Infinity", "0x10", "١٢", None]
    )
    assert_function_outputs(spark, text.parse_price, valid_cases | invalid_cases)


def test_in_domain_matches_subdomains_but_not_lookalikes(spark):
    internal_urls = [
        "https://shop.example",
        "HTTP://M.Shop.Example:8080/a",
        "https://a:b@shop.example?x",
    ]
    other_urls = [
        "https://notshop.example/",
        "https://shop.example.mirror.test/",
        "https://shop.example@ads.test/",
        "https://ads.test/?to=@shop.example",
        "shop.example/product/",
        "//shop.example/",
    ]
    cases = dict.fromkeys(internal_urls, True) | dict.fromkeys(other_urls, False)
    assert_function_outputs(
        spark, lambda url: text.in_domain(text.url_host(url), "Shop.example"), cases
    )


def test_email_and_url_helpers(spark):
    assert_function_outputs(
        spark,
        text.first_address,
        {" A@X.example |b@y.example": "a@x.example", "|b@y.example": None, None: None},
    )
    assert_function_outputs(
        spark,
        text.address_domain,
        {"a@b@c.example": "c.example", "nobody": None, "a@": ""},
    )
    assert_function_outputs(
        spark,
        text.without_query,
        {"http://a/B?c#d": "http://a/B", "http://a#b?c": "http://a", "?": ""},
    )
    assert_function_outputs(spark, text.null_to_empty, {7: "7", None: ""}, "int")


def test_time_functions_ignore_dst_in_session_timezone(spark):
    new_york_dst_gap_time = datetime(2024, 3, 10, 2, 45, 1, 999999)
    for function, expected in [
        (times.time_text, "2024-03-10 02:45:01"),
        (times.rfc2822_text, "Sun, 10 Mar 2024 02:45:01 -0000"),
        (times.epoch_seconds, Decimal("1710038701.999999")),
        (
            lambda ts: times.floor_time(ts, timedelta(minutes=30)),
            datetime(2024, 3, 10, 2, 30),
        ),
        (
            lambda ts: times.seconds_between(
                times.timestamp_literal(date(2024, 3, 10)), ts
            ),
            Decimal("9901.999999"),
        ),
    ]:
        assert_function_outputs(
            spark,
            function,
            {new_york_dst_gap_time: expected, None: None},
            "timestamp_ntz",
        )


def test_from_epoch_floors_to_whole_seconds(spark):
    cases = {
        1624000000.987654: datetime(2021, 6, 18, 7, 6, 40),
        -0.5: datetime(1969, 12, 31, 23, 59, 59),
    }
    assert_function_outputs(spark, times.from_epoch, cases, "double")


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_datetime = datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=3)))
    assert spark.range(1).select(times.timestamp_literal(aware_datetime)).first()[
        0
    ] == datetime(2023, 12, 31, 23)


def test_parser_udf_flushes_results_before_batch_ends(spark):
    def measure_arrow_memory(_: str) -> tuple:
        return pa.total_allocated_bytes(), "x" * 10_000

    input_df = spark.range(3_000, numPartitions=1).selectExpr("string(id) AS value")
    memory_df = input_df.select(
        apply_parser_udf(
            measure_arrow_memory, "value", "struct<held bigint, filler string>"
        )["held"].alias("held")
    )
    row_count, memory_growth = memory_df.selectExpr(
        "count(held)", "max(held) - min(held)"
    ).first()
    assert row_count == 3_000
    assert memory_growth < 4 << 20


def test_parser_udf_bounds_worker_memory_for_long_inputs(spark):
    class WeakRefStr(str):
        """A str subclass that supports weak references."""

    live_results = weakref.WeakSet()

    def copy_and_track(value: str) -> tuple:
        live_results.add(copy := WeakRefStr(value))
        return sum(map(len, live_results)) - len(copy), copy

    length_expr = "CASE WHEN id % 7 = 0 THEN NULL WHEN id = 50 THEN 0 WHEN id = 100 THEN 2000000 ELSE 150000 END"
    input_df = spark.range(200, numPartitions=1).selectExpr(
        f"rpad(string(id), {length_expr}) AS value"
    )
    parsed_df = input_df.withColumn(
        "result",
        apply_parser_udf(copy_and_track, "value", "struct<others bigint, copy string>"),
    )
    match_count, max_retained_chars = parsed_df.selectExpr(
        "count_if(result.copy <=> value)", "max(result.others)"
    ).first()
    assert match_count == 200
    assert max_retained_chars < 1 << 20


# The malformed response bodies are synthetic.
@pytest.mark.parametrize(
    "body",
    [
        '{"items": [{"a": 1}',
        '{"items": {}}',
        "[]",
        '{"items": []} x',
        '{"items": [NaN]}',
        "",
        "[" * 100_000,
    ],
)
def test_item_texts_returns_null_for_malformed_body(spark, body):
    assert applied(spark, json_items.item_texts, [body]) == [None]


def test_item_texts_preserves_key_order_and_number_formatting(spark):
    body = '{"items":[{"z":1.50,"a":[1E3,-0,true,null],"é":"\\/😀"},"{}",null]}'
    expected = (
        '{"z": 1.50, "a": [1E3, -0, true, null], "\\u00e9": "/\\ud83d\\ude00"}',
        '"{}"',
        "null",
    )
    assert applied(spark, json_items.item_texts, [body]) == [expected]


def test_item_entries_keeps_last_duplicate_key_and_does_not_traverse_arrays(spark):
    items = (
        '{"id":"a","x":{"id":"b"}}',
        '{"id":"a","x":{"id":"b"},"id":"c"}',
        '{"x":[{"id":"a"}]}',
        "7",
    )
    ((nested, repeated, in_array, scalar),) = applied(
        spark, json_items.item_entries, [f'{{"items":[{",".join(items)}]}}']
    )
    assert nested == (("id", '"b"', 2), ("x", '{"id": "b"}', 1))
    assert repeated[0] == ("id", '"c"', 3)
    assert [field for field, _, _ in in_array] == ["x"]
    assert scalar is None


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(JSON_VALUES, min_size=10, max_size=20))
def test_item_texts_matches_json_dumps(spark, items):
    body = json.dumps({"items": items}, separators=(",", ":"), ensure_ascii=False)
    assert applied(spark, json_items.item_texts, [body]) == [
        tuple(map(json.dumps, items))
    ]


def test_product_name_is_first_direct_text_node_of_h1(spark):
    cases = {
        "<H1 class=a> A &amp; B </H1>": " A & B ",
        "<h1><span>New</span>Saw<small>2</small>rest</h1>": "Saw",
        "<h1><b>none</b></h1><h1>second</h1>": "second",
        "<!-- <h1>old</h1> --><script>'<h1>x</h1>'</script><title><h1>t</h1></title><h1>real": "real",
        "<h1 title='a > b'>1 < 2</h1>": "1 < 2",
        "<h1>a</b>c<br>d</h1>": "ac",
        "<h1><img src=x>after\r\nimage</h2>outside": "after\nimage",
        f"<h1>&#{'9' * 5_000};&#xd800;</h1>": "\ufffd\ufffd",
        "<h1></h1>outside": None,
        "<svg><title/><style/></svg><h1>after an icon</h1>": "after an icon",
        "<h1><svg/><math><mspace/></math>Saw</h1>": "Saw",
        "<h1><svg width=1/>inside</svg>Saw</h1>": "Saw",
        "<svg><g><h1>breaks out": "breaks out",
        "<h1><span/>still inside</h1>": None,
        "<noframes><h1>a</h1></noframes><template><template></template><div><h1>b</template><h1>real": "real",
        "<div><template></div><h1>hidden</h1>": None,
        "<h1><h2>x</h2>Tail</h1>": None,
        '<h1 class="never closed>text</h1>': None,
    }
    assert_function_outputs(spark, lambda html: product_fields(html)["name"], cases)


def test_price_requires_direct_parent_with_exact_class(spark):
    price_div = '<div data-product-price="{}"></div>'.format
    cases = {
        f'<div class="product-content teaser">{price_div(1)}</div><div class=product-content>{price_div(2)}{price_div(3)}': "2",
        f'<div class="product-content"><section>{price_div(1)}</section><div></div>{price_div("2&nbsp;")}</div>': "2 ",
        f'<div class="product-content"><p>an unclosed paragraph{price_div(4)}</div>': "4",
        f'<div class="product-content"></div>{price_div(5)}': None,
        '<div class="product-content"><div DATA-PRODUCT-PRICE data-product-price=6>': "",
    }
    assert_function_outputs(
        spark, lambda html: product_fields(html)["price_raw"], cases
    )


def test_product_fields_extracts_images_and_parameters(spark):
    html = """
        <picture id="x-picture-box-id-generated-0"><source media="480px" srcset="small">
            <source media="1024px" srcset="a">
            <source media="1024px" srcset=""><source media="1024px"><span><source media="1024px" srcset="deep"></span>
            <source media="1024px" srcset="a"/></picture>
        <picture id="banner"><source media="1024px" srcset="banner"></picture>
        <div class="def-list__group"><dt>Type<dd>Saw</div>
        <div class="def-list__group"><dt>Size </dt><dd> 2 </dd></div>
        <div class="def-list__group"><dd>no name</dd></div>
        <div class="def-list__group hidden"><dt>Hidden</dt><dd>x</dd></div>
        <div class="def-list__group"><dt>Manual</dt><dd>first</dd></div>
        <div class="def-list__group"><dt>Manual</dt><dd><a>link</a></dd></div>"""
    ((_, _, images, parameters),) = applied(spark, product_fields, [html])
    assert images == ("a", "", "a")
    assert parameters == (("Manual", None), ("Size ", " 2 "), ("Type", "Saw"))


def test_listing_fields_extracts_urls_and_pagination(spark):
    html = """<PRODUCT-CARD DATA-PRODUCT-URL='/a?x=1&amp;y=2&copy=3'></PRODUCT-CARD><product-card></product-card>
        <product-cards data-product-url=/no><product-card data-product-url=/b/>
        <uc-pagination current=" 1 "></uc-pagination><uc-pagination current=2 total=3>"""
    assert_function_outputs(
        spark,
        listing_fields,
        {
            html: (("/a?x=1&y=2&copy=3", "/b/"), " 1 ", None),
            "": ((), None, None),
            None: None,
        },
    )


def test_html_parsers_tolerate_fuzzed_markup(spark):
    # Generate synthetic pages from random markup fragments.
    fragments = [
        *"<>/=\"'&#;! -\0é",
        "<h1",
        "</h1",
        "<div class=def-list__group>",
        "<dt",
        "<dd",
        "</p",
        "<script",
        "<!--",
    ]
    rng = random.Random(1)
    pages = [
        "".join(rng.choices([*fragments, "<product-card data-product-url"], k=40))
        for _ in range(5_000)
    ]
    for parser in (product_fields, listing_fields):
        assert None not in applied(spark, parser, pages)


@pytest.mark.parametrize("repeated", ["</i>", "<li></li>"])
def test_malformed_markup_parses_in_linear_time(repeated):
    html = "<span>" * 20_000 + repeated * 20_000
    start_time = time.process_time()
    assert shop_html._parse_product_html(f"{html}<h1>last</h1>")[0] == "last"
    assert time.process_time() - start_time < 1


def test_get_json_string_returns_only_string_values(spark):
    values = {'"7"': "7", '""': "", '"{}"': "{}", '"\\u00e9"': "é"} | dict.fromkeys(
        ["7", "true", "null", '{"b": 1}']
    )
    cases = {
        f'{{"x": 1, "x": 2, "a": {{"b-c": {value}}}}}': expected
        for value, expected in values.items()
    }
    cases |= dict.fromkeys(['{"a": 5}', "[", "", None])
    assert_function_outputs(
        spark, lambda document: text.get_json_string(document, "a.b-c"), cases
    )


def test_large_page_is_parsed_without_truncation(spark):
    padding = F.repeat(F.lit("<p>filler <b>text</b>"), 20_000)
    result_df = spark.range(1).select(
        product_fields(F.concat(padding, F.lit("<h1>last</h1>")))["name"]
    )
    assert result_df.first()[0] == "last"
