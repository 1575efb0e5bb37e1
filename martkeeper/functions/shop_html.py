"""Extract fields from a shop's listing and product pages.

Spark's XPath functions require well-formed XML, so the HTML is parsed in Python, following the browser rules that
affect these fields: case-insensitive names, entities, comments, scripts and templates, inline SVG and MathML, void
tags and omitted end tags. Parsing time is linear in the page size, even for malformed input.
"""

import re
from collections import defaultdict
from collections.abc import Hashable
from dataclasses import dataclass, field
from html import unescape
from html.entities import html5

from pyspark.sql import Column

from martkeeper.functions.python_udf import apply_parser_udf

# Tags, attributes and CSS classes that identify fields on the shop's pages.
_CARD_TAG = "product-card"
_CARD_LINK_ATTR = "data-product-url"
_PAGER_TAG = "uc-pagination"
_OFFER_CLASS = "product-content"
_PRICE_ATTR = "data-product-price"
_GALLERY_ID_PREFIX = "picture-box-id-generated-"
_LARGE_MEDIA = "1024px"
_PARAMETER_CLASS = "def-list__group"

_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
# Matches text, a start or end tag, a comment, or a declaration.
_TOKEN = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?]))++)
      | <(/?)([a-z][^\s/>]*+)({_TAG_BODY})(>?)
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_SELF_CLOSING = re.compile(
    r"""(?:[^=/]++|=\s*+(?:"[^"]*+"|'[^']*+'|\S*+)|/(?!\Z))*+/""", re.ASCII
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#\w+;?|[A-Za-z0-9]+[;=]?)", re.ASCII)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")

# Tag categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SCOPE_BOUNDARY_TAGS = frozenset("caption object table td th".split())
_PARAGRAPH_CLOSING_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_BLOCK_TAGS = _PARAGRAPH_CLOSING_TAGS | _SCOPE_BOUNDARY_TAGS | {"button"}
_LIST_ITEM_BOUNDARY_TAGS = _BLOCK_TAGS - {"address", "div", "p"}
_LIST_ITEM_GROUPS = {
    "li": frozenset(["li"]),
    **dict.fromkeys(["dt", "dd"], frozenset(["dt", "dd"])),
}
_TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
_RAW_TEXT_ENDS = {
    tag: re.compile(
        rf"</{tag}(?=[\s/>])[^>]*+>?|\Z" if tag != "plaintext" else r"\Z",
        re.ASCII | re.IGNORECASE,
    )
    for tag in "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
}
_HTML_INTEGRATION_TAGS = frozenset("desc foreignobject mi mn mo ms mtext title".split())
_FOREIGN_BREAKOUT_TAGS = _HEADING_TAGS | frozenset(
    "b big blockquote body br center code dd div dl dt em embed head hr i img li listing menu meta nobr ol p pre ruby "
    "s small span strike strong sub sup table tt u ul var".split()
)
# Tag groups used to look up open elements, and the index keys for each tag.
_TAG_GROUPS = (
    _HEADING_TAGS,
    _SCOPE_BOUNDARY_TAGS,
    _BLOCK_TAGS,
    _LIST_ITEM_BOUNDARY_TAGS,
    _LIST_ITEM_GROUPS["li"],
    _LIST_ITEM_GROUPS["dt"],
)
_INDEX_KEYS_BY_TAG = {
    tag: (tag, *(group for group in _TAG_GROUPS if tag in group)) for tag in _BLOCK_TAGS
}


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    attributes: str
    parent: "_Element | None"
    # True if the element's content is SVG or MathML.
    foreign: bool = False
    text_parts: list[str] = field(default_factory=list)

    @property
    def first_text(self) -> str | None:
        return (
            "".join(map(_decode_entities, self.text_parts)) if self.text_parts else None
        )

    def get(self, name: str) -> str | None:
        for attr_name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            self.attributes
        ):
            if attr_name.lower() == name:
                return _ENTITY.sub(
                    _decode_attribute_entity, double_quoted or single_quoted or unquoted
                )
        return None

    def is_div(self, css_class: str) -> bool:
        return self.tag == "div" and self.get("class") == css_class


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first replacing overlong numeric references that would make ``unescape`` raise."""
    return unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute value. Names must match in full, so a URL with '&copy=1' is unchanged."""
    return (
        _decode_entities(entity[0])
        if entity[1].startswith("#") or entity[1] in html5
        else entity[0]
    )


class _OpenElementStack:
    """Stack of open elements, with their depths indexed by tag and tag group."""

    def __init__(self):
        self.stack = [_Element("", "", None)]
        self.depths: dict[Hashable, list[int]] = defaultdict(list)

    def start(self, tag: str, attributes: str) -> _Element:
        while tag in _FOREIGN_BREAKOUT_TAGS and self.stack[-1].foreign:
            self._pop()
        is_foreign = tag in ("svg", "math") or self.stack[-1].foreign
        if not is_foreign and tag in _PARAGRAPH_CLOSING_TAGS:
            if tag in _LIST_ITEM_GROUPS:
                self._close(_LIST_ITEM_GROUPS[tag], _LIST_ITEM_BOUNDARY_TAGS)
            self._close("p", _BLOCK_TAGS)
            if tag in _HEADING_TAGS and self.stack[-1].tag in _HEADING_TAGS:
                self._pop()
        element = _Element(
            tag,
            attributes,
            self.stack[-1],
            is_foreign and tag not in _HTML_INTEGRATION_TAGS,
        )
        if not (
            _SELF_CLOSING.fullmatch(attributes) if is_foreign else tag in _VOID_TAGS
        ):
            for key in _INDEX_KEYS_BY_TAG.get(tag) or (tag,):
                self.depths[key].append(len(self.stack))
            self.stack.append(element)
        return element

    def end(self, tag: str) -> bool:
        if tag == self.stack[-1].tag:
            self._pop()
            return True
        boundary = (
            "template"
            if tag in _TABLE_TAGS or tag == "template"
            else _SCOPE_BOUNDARY_TAGS if tag in _BLOCK_TAGS else _BLOCK_TAGS
        )
        return self._close(_HEADING_TAGS if tag in _HEADING_TAGS else tag, boundary)

    def _close(self, key: Hashable, boundary: Hashable) -> bool:
        """Close the innermost element matching ``key``, unless a ``boundary`` element or template is open inside it."""
        depth, *boundary_depths = (
            depths[-1] if (depths := self.depths[k]) else 0
            for k in (key, boundary, "template")
        )
        if depth < max(1, *boundary_depths):
            return False
        while len(self.stack) > depth:
            self._pop()
        return True

    def _pop(self) -> None:
        tag = self.stack.pop().tag
        for key in _INDEX_KEYS_BY_TAG.get(tag) or (tag,):
            self.depths[key].pop()


def _parse_elements(html: str, target_tags: set[str]) -> list[_Element]:
    """Return elements matching ``target_tags`` in document order, each with its parent and first direct text node."""
    html = html.replace("\r\n", "\n").replace("\r", "\n")
    matches = []
    open_elements = _OpenElementStack()
    in_first_text = False
    position = 0
    while token := _TOKEN.match(html, position):
        text, end_slash, tag, attributes, closing_bracket = token.groups("")
        position = token.end()
        tag = tag.lower()
        current = open_elements.stack[-1]
        if text:
            if current.tag in target_tags and (in_first_text or not current.text_parts):
                current.text_parts.append(text)
                in_first_text = True
        elif end_slash:
            # Unmatched end tags are ignored and don't split a text node, except </p> and </br>, which create elements.
            in_first_text = (
                not open_elements.end(tag) and in_first_text and tag not in ("p", "br")
            )
        else:
            in_first_text = False
            if tag in _RAW_TEXT_ENDS and not current.foreign:
                position = _RAW_TEXT_ENDS[tag].search(html, position).end()
            elif closing_bracket:
                element = open_elements.start(tag, attributes)
                if tag in target_tags and not open_elements.depths["template"]:
                    matches.append(element)
    return matches


def _first_non_null(values) -> str | None:
    return next((value for value in values if value is not None), None)


def _parse_listing_html(html: str) -> tuple:
    elements = _parse_elements(html, {_CARD_TAG, _PAGER_TAG})
    paths = [
        element.get(_CARD_LINK_ATTR) for element in elements if element.tag == _CARD_TAG
    ]
    pager = _first_non_null(
        element for element in elements if element.tag == _PAGER_TAG
    )
    return (
        [path for path in paths if path is not None],
        pager and pager.get("current"),
        pager and pager.get("total"),
    )


def _parse_product_html(html: str) -> tuple:
    names, prices, images, groups = [], [], [], {}
    for element in _parse_elements(html, {"h1", "div", "source", "dt", "dd"}):
        tag, parent = element.tag, element.parent
        if tag == "h1":
            names.append(element.first_text)
        elif tag == "div":
            if parent.is_div(_OFFER_CLASS):
                prices.append(element.get(_PRICE_ATTR))
            if element.is_div(_PARAMETER_CLASS):
                groups[element] = {}
        elif tag == "source":
            is_large = _LARGE_MEDIA in (element.get("media") or "")
            if (
                is_large
                and parent.tag == "picture"
                and _GALLERY_ID_PREFIX in (parent.get("id") or "")
            ):
                images.append(element.get("srcset"))
        elif parent in groups and element.first_text is not None:
            groups[parent].setdefault(tag, element.first_text)
    parameters = {
        group["dt"]: group.get("dd") for group in groups.values() if "dt" in group
    }
    return (
        _first_non_null(names),
        _first_non_null(prices),
        [url for url in images if url is not None],
        sorted(parameters.items()),
    )


def listing_fields(html: Column | str) -> Column:
    """Extract a listing's product ``paths`` in order, and the ``current`` and ``total`` page numbers as raw strings."""
    return apply_parser_udf(
        _parse_listing_html,
        html,
        "struct<paths array<string>, current string, total string>",
    )


def product_fields(html: Column | str) -> Column:
    """Extract a product's name, raw price, large images and sorted parameters. Duplicate names keep the last value."""
    fields = "name string, price_raw string, images array<string>, parameters array<struct<name string, value string>>"
    return apply_parser_udf(_parse_product_html, html, f"struct<{fields}>")
