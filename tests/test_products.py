"""Test the product queries against a plain Python reference crawl built on the standard library's HTML parser."""

import math
import re
from collections import defaultdict
from datetime import date, datetime
from html.parser import HTMLParser
from itertools import pairwise
from statistics import mean, median
from types import SimpleNamespace
from xml.etree.ElementTree import Element, SubElement

import pyarrow.parquet as pq
import pytest

from martkeeper.plans.defaults import SHOP_ORIGIN as ORIGIN
from martkeeper.plans.products import catalog, price_model, queries
from martkeeper.plans.products.pages import get_latest_pages
from martkeeper.sources import schemas
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    table,
    write_parquet,
    write_tables,
)


class HtmlTree(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.open = [Element("root")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(self.open[-1], tag, dict(attrs))
        if tag not in ("br", "img", "meta", "source"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if tag in [element.tag for element in self.open]:
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.open[-1], "text", value=data)

    def values(self, path: str, attribute: str) -> list[str]:
        return [
            element.get(attribute)
            for element in self.open[0].findall(f".//{path}[@{attribute}]")
        ]


def number(numeric_type, text):
    try:
        return numeric_type(text)
    except (TypeError, ValueError):
        return None


def read(fetch: dict) -> SimpleNamespace:
    page = SimpleNamespace(**fetch)
    tree = HtmlTree(fetch["html"])
    page.name = next(iter(tree.values("h1/text", "value")), None)
    page.price_raw = next(
        iter(tree.values("div[@class='product-content']/div", "data-product-price")),
        None,
    )
    page.price = number(float, page.price_raw)
    pictures = [
        picture
        for picture in tree.open[0].iter("picture")
        if "picture-box-id-generated-" in picture.get("id", "")
    ]
    page.images = [
        s.get("srcset")
        for picture in pictures
        for s in picture.findall("source[@srcset]")
        if "1024px" in s.get("media", "")
    ]
    page.parameters = {}
    for group in tree.open[0].findall(".//div[@class='def-list__group']"):
        name = group.find("dt/text")
        value = group.find("dd/text")
        if name is not None:
            page.parameters[name.get("value")] = (
                None if value is None else value.get("value")
            )
    page.links = [
        ORIGIN + path for path in tree.values("product-card", "data-product-url")
    ]
    pagination = next(tree.open[0].iter("uc-pagination"), {})
    page.current, page.total = number(int, pagination.get("current")), number(
        int, pagination.get("total")
    )
    has_next_page = None not in (page.current, page.total) and page.current < page.total
    page.next_url = (
        f"{page.url.split('?')[0]}?page={page.current + 1}" if has_next_page else None
    )
    return page


class SiteReferenceModel:
    """Compute the expected rows for each query in a method of the same name."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.fetches = (
            pq.read_table(f"{data_dir}/site_fetches.parquet").sort_by("seq").to_pylist()
        )
        self.pages = [
            read(fetch)
            for fetch in self.fetches
            if fetch["status"] == 200 and fetch["html"] is not None
        ]
        self.listings = [
            page for page in self.pages if page.url.startswith(f"{ORIGIN}/catalogue/")
        ]
        self.products = [
            page for page in self.pages if page.url.startswith(f"{ORIGIN}/product/")
        ]
        self.latest = {page.url: page for page in self.products}
        self.first_in_crawl = {
            (page.crawl_date, page.url): page for page in reversed(self.pages)
        }
        self.last_in_crawl = {(page.crawl_date, page.url): page for page in self.pages}

    def listing_product_links(self):
        return [
            (page.seq, pos, page.url, link)
            for page in self.listings
            for pos, link in enumerate(page.links)
        ]

    def listing_next_page(self):
        return [
            (page.seq, page.url, page.current, page.total, page.next_url)
            for page in self.listings
        ]

    def product_page_extract(self):
        return [
            (page.seq, page.url, page.name, page.price, page.price_raw, page.images)
            for page in self.products
        ]

    def product_parameters(self):
        return [
            (page.seq, name, page.url, value)
            for page in self.products
            for name, value in page.parameters.items()
        ]

    def image_request_manifest(self):
        images = [
            (link, pos, url)
            for link, page in self.latest.items()
            for pos, url in enumerate(page.images)
        ]
        return [image for image in images if re.match("[A-Za-z]+://", image[2])]

    def image_results_attach(self):
        paths = {
            fetch["url"]: fetch["stored_path"] if fetch["status"] == 200 else None
            for fetch in self.fetches
        }
        for link, page in self.latest.items():
            stored_urls = [url for url in page.images if paths.get(url) is not None]
            any_requested = any(url in paths for url in page.images)
            yield (
                (link, stored_urls, [paths[url] for url in stored_urls])
                if any_requested
                else (link, page.images, None)
            )

    def product_price_changes(self):
        for link in self.latest:
            for old, new in pairwise(
                page
                for page in self.products
                if page.url == link and page.price is not None
            ):
                if old.price != new.price:
                    ratio = new.price / old.price if old.price else None
                    yield new.seq, link, new.fetched_at, old.price, new.price, ratio

    def crawl_frontier(self):
        linked_keys = {
            (page.crawl_date, url)
            for page in self.listings
            for url in [*page.links, page.next_url]
            if url
        }
        for page_key in linked_keys - set(self.first_in_crawl):
            statuses = [
                fetch["status"]
                for fetch in self.fetches
                if (fetch["crawl_date"], fetch["url"]) == page_key
            ]
            yield *page_key, len(statuses), statuses[-1] if statuses else None

    def category_price_summary(self):
        links = defaultdict(set)
        for page in self.listings:
            links[page.crawl_date, page.url.split("/")[4]].update(page.links)
        for (day, category), urls in links.items():
            pages = [self.last_in_crawl.get((day, url)) for url in urls]
            prices = [page.price for page in pages if page and page.price is not None]
            price_stats = [
                aggregate(prices) if prices else None
                for aggregate in (min, median, max)
            ]
            yield day, category, len(urls), len(prices), *price_stats

    def reachable_product_pages(self):
        hops = {}
        for (day, url), page in self.first_in_crawl.items():
            visited_urls = []
            while (
                re.fullmatch(f"{ORIGIN}/catalogue/[^/]+/", url)
                and page
                and page.url not in visited_urls
            ):
                for link in page.links:
                    hops[day, link] = min(
                        len(visited_urls), hops.get((day, link), math.inf)
                    )
                visited_urls.append(page.url)
                page = self.first_in_crawl.get((day, page.next_url))
        return [
            (*page_key, page.seq, hops[page_key])
            for page_key, page in self.first_in_crawl.items()
            if page_key in hops
        ]

    def product_catalog_load(self):
        reachable_seqs = {seq for _, _, seq, _ in self.reachable_product_pages()}
        return self.upserted(page for page in self.pages if page.seq in reachable_seqs)

    def product_catalog_image_load(self):
        reachable_seqs = {seq for _, _, seq, _ in self.reachable_product_pages()}
        pages_with_images = {
            page.url: page
            for page in self.pages
            if page.seq in reachable_seqs and page.images
        }
        for *fields, images, parameters in map(
            dict.values, self.product_catalog_load()
        ):
            fetches_to_date = (
                fetch
                for fetch in self.fetches
                if images
                and fetch["crawl_date"] <= pages_with_images[fields[0]].crawl_date
            )
            paths = {
                fetch["url"]: fetch["stored_path"] if fetch["status"] == 200 else None
                for fetch in fetches_to_date
            }
            stored_urls = [url for url in images if paths.get(url) is not None]
            image_fields = (
                (stored_urls, [paths[url] for url in stored_urls])
                if paths.keys() & images
                else (images, None)
            )
            yield *fields, *image_fields, parameters

    def document_upsert(self):
        return self.upserted(self.products)

    @staticmethod
    def upserted(pages):
        products = {}
        for page in pages:
            product = products.setdefault(
                page.url,
                dict(link=page.url, name=None, price=None, price_raw=None, images=[]),
            )
            if page.name is not None:
                product.update(name=page.name)
            if page.price_raw is not None:
                product.update(price=page.price, price_raw=page.price_raw)
            product.update(
                images=page.images or product["images"],
                parameters=sorted(page.parameters.items()),
            )
        return list(products.values())


def make_listing_html(current_page, total_pages, *paths: str) -> str:
    cards_html = "".join(
        f'<product-card data-product-url="{path}"></product-card>' for path in paths
    )
    return f'{cards_html}<uc-pagination current="{current_page}" total="{total_pages}"></uc-pagination>'


def make_product_html(name="", price=None, images=(), **parameters) -> str:
    price_html = (
        ""
        if price is None
        else f'<div class="product-content"><div data-product-price="{price}"></div></div>'
    )
    sources_html = "".join(f'<source media="1024px" srcset="{url}">' for url in images)
    parameters_html = "".join(
        f'<div class="def-list__group"><dt>{key}</dt><dd>{value}</dd></div>'
        for key, value in parameters.items()
    )
    return f'<h1>{name}</h1>{price_html}<picture id="picture-box-id-generated-0">{sources_html}</picture>{parameters_html}'


@pytest.fixture(scope="module")
def odd_site(tmp_path_factory) -> str:
    """Write two synthetic crawls with skipped, cyclic and broken pagination, refetched pages and failed downloads."""
    ok_url, failed_url, unfetched_url = (
        f"https://img.shop.example/{name}.jpg" for name in ("good", "lost", "never")
    )
    fetches = [
        (1, "/catalogue/a/", 500, make_listing_html(1, 9, "/product/error/")),
        (
            1,
            "/catalogue/a/",
            200,
            make_listing_html(3, 9, "/product/p/", "/offer/", "/product/gone/"),
        ),
        (1, "/catalogue/a/", 200, make_listing_html(1, 9, "/product/unlinked/")),
        (1, "/catalogue/a/?page=2", 200, make_listing_html(2, 9, "/product/unlinked/")),
        (1, "/catalogue/a/?page=4", 200, make_listing_html(4, 9, "/product/p/")),
        (1, "/catalogue/a/?page=5", 200, make_listing_html(3, 9, "/product/q/")),
        (1, "/catalogue/empty/", 200, make_listing_html("x", 2)),
        (
            1,
            "/product/p/",
            200,
            make_product_html("Saw", 0, [ok_url, "", failed_url, ok_url], Type="Tool"),
        ),
        (1, "/product/p/", 200, make_product_html("Refetched", 5)),
        (
            1,
            "/product/q/",
            200,
            make_product_html("Nail", 2, [unfetched_url, "//bare"]),
        ),
        (1, "/product/gone/", 404, "missing"),
        (1, "/product/gone/", None, None),
        (1, "/product/unlinked/", 200, make_product_html("Glue", 9, [failed_url])),
        (
            1,
            "/product/error/",
            200,
            make_product_html("Tape", 1, [ok_url, failed_url, ok_url]),
        ),
        (1, "/offer/", 200, make_product_html("Offer", "1e1")),
        (1, ok_url, 200, None),
        (1, failed_url, 200, None),
        (2, failed_url, 503, None),
        (2, "/catalogue/a/", 200, make_listing_html(1, 2, "/product/p/")),
        (2, "/product/p/", 200, make_product_html("", "on request")),
    ]
    rows = [
        (
            seq,
            date(2024, 1, day),
            ORIGIN + url if url[0] == "/" else url,
            datetime(2024, 1, day),
            status,
            html,
            f"f/{seq}",
        )
        for seq, (day, url, status, html) in enumerate(fetches)
    ]
    return write_tables(tmp_path_factory.mktemp("site"), site_fetches=rows)


@pytest.fixture(scope="module", params=["sample", "odd_site"])
def site(request) -> SiteReferenceModel:
    return SiteReferenceModel(request.getfixturevalue(request.param))


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in vars(SiteReferenceModel)
        if name[0] != "_" and hasattr(queries, name)
    ],
)
def test_query_matches_reference_model(spark, site, name):
    result_df = getattr(queries, name)(spark, site.data_dir)
    expected = list(getattr(site, name)())
    assert expected
    assert_rows_equal(result_df, expected)
    assert (
        get_executed_plan(result_df).count("ArrowEvalPython") <= 1
    ), "a page is parsed more than once"


def test_reloading_older_crawl_is_idempotent(spark, odd_site, tmp_path):
    def load_catalog(**options):
        catalog_table = catalog.load_crawls(
            spark, f"{odd_site}/site_fetches.parquet", str(tmp_path), **options
        )
        return catalog_table.read().select(*catalog.PRODUCT_COLUMNS)

    assert load_catalog(domain="other.example").isEmpty()
    assert load_catalog(seeds=[f"{ORIGIN}/catalogue/empty/"]).isEmpty()
    assert_rows_equal(
        load_catalog(since=date(2024, 1, 2)),
        [(f"{ORIGIN}/product/p/", None, None, "on request", [], [])],
    )
    for _ in range(2):
        assert_rows_equal(
            load_catalog(seeds=[f"{ORIGIN}/catalogue/a/"]),
            SiteReferenceModel(odd_site).product_catalog_load(),
        )


def test_incremental_load_parses_only_new_and_changed_crawls(
    spark, tmp_path, monkeypatch
):
    parsed_days = []
    original_parse_products = catalog.parse_products

    def land_and_load(*fetches):
        rows = [
            (seq, date(2024, 1, day), ORIGIN + path, None, 200, html, None)
            for seq, day, path, html in fetches
        ]
        write_parquet(
            tmp_path / "fetches" / f"{len(parsed_days)}.parquet",
            schemas.SITE_FETCHES,
            rows,
        )
        return (
            catalog.load_crawls(spark, f"{tmp_path}/fetches", f"{tmp_path}/products")
            .read()
            .select("name")
        )

    def parse_products_spy(pages_df):
        parsed_days.append({page.crawl_date.day for page in pages_df.collect()})
        return original_parse_products(pages_df)

    monkeypatch.setattr(catalog, "parse_products", parse_products_spy)
    listing_html = make_listing_html(1, 1, "/product/p/", "/product/q/")
    land_and_load(
        (1, 1, "/catalogue/a/", listing_html),
        (2, 1, "/product/p/", make_product_html("Old")),
    )
    land_and_load(
        (5, 2, "/catalogue/a/", listing_html),
        (6, 2, "/product/p/", make_product_html("New")),
    )
    land_and_load((3, 1, "/product/q/", make_product_html("Late")))
    assert_rows_equal(land_and_load(), [("New",), ("Late",)])
    assert parsed_days == [{1}, {2}, {1}]


def test_get_latest_pages_does_not_shuffle_html(spark, sample):
    plan = get_executed_plan(
        get_latest_pages(spark.read.parquet(f"{sample}/site_fetches.parquet"))
    )
    assert "max_by" not in plan and plan.count("Exchange hashpartitioning") == 0


def test_price_model_handles_high_cardinality_brands(spark):
    products_df = spark.range(18_006).selectExpr(
        "id AS seq",
        "string(id) AS link",
        "'Saw' AS name",
        "exp(pmod(hash(id % 3001), 500) / 100) AS price",
        "array(struct('Brand' AS name, concat('b', id % 3001) AS value)) AS parameters",
    )
    test_df = price_model.estimate_prices(products_df).where("split = 'test'")
    assert (
        test_df.selectExpr(
            "avg(abs(ln(estimate / price))) / avg(abs(ln(price) - 2.5))"
        ).first()[0]
        < 0.3
    )


def test_price_model_outperforms_median_baseline_on_test_split(spark, sample):
    estimates = queries.product_price_model(spark, sample).collect()
    latest_pages = SiteReferenceModel(sample).latest
    expected_splits = {
        link: "unpriced" if not page.price else "train" if page.seq % 5 else "test"
        for link, page in latest_pages.items()
    }
    assert {row.link: row.split for row in estimates} == expected_splits
    assert all(row.estimate > 0 for row in estimates)

    median_price = median(row.price for row in estimates if row.split == "train")
    test_rows = [row for row in estimates if row.split == "test"]
    model_error = mean(abs(math.log(row.estimate / row.price)) for row in test_rows)
    assert model_error < 0.4 * mean(
        abs(math.log(median_price / row.price)) for row in test_rows
    )


@pytest.mark.parametrize(("price", "estimate"), [(20.0, 20.0), (-1.0, 1.0)])
def test_price_model_handles_minimal_training_data(spark, price, estimate):
    schema = "seq int, link string, name string, price double, parameters array<struct<name string, value string>>"
    rows = [
        (1, "a", None, price, [("Weight", "2")]),
        (5, "held out", "Saw", 999.0, [("Weight", None), ("Size", "NaN")]),
    ]
    assert_rows_equal(
        price_model.estimate_prices(table(spark, schema, rows)).select("estimate"),
        [(estimate,)] * 2,
    )
