"""Extracts candidate PII spans from text. Every detector runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from martkeeper.llm.arrays import matches_regex
from martkeeper.llm.pii_lists import GIVEN_NAMES, STREET_WORDS, TITLES

# Kinds that are always treated as PII when well-formed.
HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9]++(?:[ -][0-9]++)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
_NAME_RUN = re.compile(
    rf"\b(?:(?:Mrs?|Ms|Dr|Prof|Sra?)\. |{_CAPITALISED} )+{_CAPITALISED}(?:-{_CAPITALISED})?\b"
)
_MAX_NAME_WORDS = 3
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"

# Kinds prone to false positives, each mapped to (cheap prefilter regex, candidate regex).
_AMBIGUOUS_PATTERNS = {
    "spelled_email": (
        r"[\[( ]dot[\]) ]|[\[(]at[\])]",
        rf"(?<![\w.+-])[\w.+-]++(?:{_AT}(?:[\w-]++{_DOT}){{1,3}}| ?[\[(]at[\])] ?(?:[\w-]++\.){{1,3}})[a-z]{{2,12}}\b",
    ),
    "national_id": (r"-[0-9]{4}", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    "iban": (
        r"[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    "ipv6": (
        r":[0-9a-fA-F]{0,4}:",
        r"(?<![\w:])(?:[0-9a-fA-F]{1,4}::?){2,7}[0-9a-fA-F]{1,4}(?![\w:])",
    ),
    "mistyped_card": (
        r"[0-9]{4}[ -]?[0-9]{4}",
        r"(?<![0-9-])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9-])",
    ),
    "local_phone": (
        r"[0-9]{3}[ .-][0-9]{3}",
        r"(?<![0-9.+-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9-]|\.[0-9])",
    ),
    "birth_date": (
        r"[0-9][./-][0-9]+[./-][0-9]",
        r"\b(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2})\b",
    ),
    "address": (
        r"[0-9] \p{Lu}",
        rf"\b[0-9]{{1,5}} (?:{_CAPITALISED} ){{1,3}}(?:{'|'.join(STREET_WORDS)})\b",
    ),
}


class Candidate(NamedTuple):
    start: int
    end: int
    kind: str


def candidates_by_text(texts: pa.Array) -> Iterator[tuple[str, list[Candidate]]]:
    """Yield each text with its candidates, sorted by start and then kind. Ambiguous candidates never overlap others."""
    prefilters = {
        "certain": "[0-9@]",
        **{kind: prefilter for kind, (prefilter, _) in _AMBIGUOUS_PATTERNS.items()},
    }
    prefilters["name"] = (
        rf"(?:{_CAPITALISED}|(?:Mrs?|Ms|Dr|Prof|Sra?)\.) {_CAPITALISED}"
    )
    prefilter_matches = np.stack(
        [matches_regex(texts, prefilter) for prefilter in prefilters.values()], axis=1
    )
    for text_index, flags in enumerate(prefilter_matches.tolist()):
        if not any(flags):
            yield "", []
            continue
        text = texts[text_index].as_py()
        candidates, covered = [], bytearray(len(text))
        for detector in (detector for detector, flag in zip(prefilters, flags) if flag):
            for start, end, kind in _find_ambiguous_spans(text, detector):
                if detector == "certain" or not any(covered[start:end]):
                    candidates.append(Candidate(start, end, kind))
                    covered[start:end] = b"\1" * (end - start)
        yield text, sorted(candidates, key=lambda candidate: candidate.start)


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _find_ambiguous_spans(text: str, detector: str) -> Iterator[tuple[int, int, str]]:
    if detector == "certain":
        return _find_high_confidence_spans(text)
    if detector == "name":
        return _find_name_spans(text)
    return (
        (*match.span(), detector)
        for match in re.finditer(_AMBIGUOUS_PATTERNS[detector][1], text)
    )


def _find_high_confidence_spans(text: str) -> Iterator[tuple[int, int, str]]:
    # Scan backwards from each "@" to avoid retrying the local-part match at every character of a long word.
    scan_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = scan_start + len(
            text[scan_start : match.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        scan_start = match.start() + 1
        if match[1] and start < match.start():
            scan_start = match.end()
            yield start, scan_start, "email"
    for match in _IP.finditer(text):
        if all(
            len(octet := digits.lstrip("0")) < 4 and int(octet or 0) <= 255
            for digits in match[0].split(".")
        ):
            yield *match.span(), "ip"
    for match in _DIGIT_RUN.finditer(text):
        if (
            len(match[0]) >= 12
            and 12 <= len(digits := extract_digits(match[0])) <= 19
            and passes_luhn(digits)
        ):
            yield *match.span(), "card"
    for match in _PHONE.finditer(text):
        if 9 <= len(extract_digits(match[0])) <= 15:
            yield *match.span(), "phone"


def _find_name_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield one span per run of capitalised words, starting at the first given name or word after a title, if any."""
    for match in _NAME_RUN.finditer(text):
        words = match[0].split(" ")
        normalized = [word.rstrip(".").lower() for word in words]
        name_indices = (
            i
            for i, word in enumerate(normalized)
            if word in GIVEN_NAMES or (i and normalized[i - 1] in TITLES)
        )
        first_index = next((i for i in name_indices if normalized[i] not in TITLES), 0)
        start = match.start() + sum(len(word) + 1 for word in words[:first_index])
        yield start, start + len(
            " ".join(words[first_index : first_index + _MAX_NAME_WORDS])
        ), "name"
