"""Labeling functions for PII candidates. Each votes 1 (PII), -1 (not PII) or 0 (abstain)."""

import ipaddress
import re
from typing import NamedTuple

from martkeeper.llm import pii_lists as lists
from martkeeper.llm.pii_candidates import (
    HIGH_CONFIDENCE_KINDS,
    Candidate,
    extract_digits,
)

_CONTEXT_CHARS, _CUE_WORDS = 48, 4
_WORD = re.compile(r"[^\W\d_]+")


class Mention(NamedTuple):
    """A candidate with its context. ``words`` holds its own words and ``lead`` the few preceding ones, lowercased."""

    kind: str
    value: str
    before: str
    after: str
    words: list[str]
    lead: list[str]

    @classmethod
    def of(cls, text: str, candidate: Candidate) -> "Mention":
        start, end, kind = candidate
        value = text[start:end]
        before = text[max(start - _CONTEXT_CHARS, 0) : start]
        prev_words = _WORD.findall(before.lower())[-_CUE_WORDS:]
        return cls(
            kind,
            value,
            before,
            text[end : end + _CONTEXT_CHARS],
            _WORD.findall(value.lower()),
            prev_words,
        )

    def votes(self) -> list[int]:
        """Return the votes of ``LABELERS``, plus a fallback vote that is negative if they all abstain."""
        votes = [int(labeler(self)) for labeler in LABELERS]
        return [*votes, -(not any(votes))]

    def traits(self) -> list[str]:
        """Return the text features the span classifier uses alongside the votes: kind, shape and context words."""
        shape = re.sub(r"\d+", "9", _WORD.sub("a", self.value[:_CONTEXT_CHARS]))
        features = ["", f"shape {shape}", *(f"after {word}" for word in self.lead[-2:])]
        features += (f"before {word}" for word in _WORD.findall(self.after.lower())[:1])
        return [f"{self.kind} {feature}" for feature in features]


def well_formed(mention: Mention) -> int:
    """Regex: the value passes the format and checksum validation for its kind."""
    match mention.kind:
        case "iban":
            iban = mention.value.replace(" ", "")
            valid = (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            )
        case "national_id":
            valid = re.fullmatch(
                r"(?!000|666|9)...-(?!00)..-(?!0000)....", mention.value
            )
        case "ipv6":
            valid = _parse_ip_address(mention.value)
        case "local_phone":
            return bool(
                re.fullmatch(r"\(\d+\).*|[2-9]\d\d([.-])\d{3}\1\d{4}", mention.value)
            )
        case "spelled_email":
            return bool(re.search(r"[\[(]", mention.value))
        case kind:
            return kind in HIGH_CONFIDENCE_KINDS
    return 1 if valid else -1


def filler(mention: Mention) -> int:
    """Regex: the value looks like a placeholder, with a repeated word, a repeated digit or sequential digits."""
    if mention.kind == "name":
        return -(len(set(mention.words)) < len(mention.words))
    return -bool(re.fullmatch(r"(.)\1{6,}|0?12345678.*", extract_digits(mention.value)))


def embedded(mention: Mention) -> int:
    """Regex: the value is a substring of a longer token, path or currency amount."""
    return -bool(
        re.fullmatch(r"[\w/$€£]", mention.before[-1:])
        or re.match(r"\w|/\w", mention.after)
    )


def given_name(mention: Mention) -> int:
    """Gazetteer: a name starts with a known given name."""
    return mention.kind == "name" and mention.words[0] in lists.GIVEN_NAMES


def surname(mention: Mention) -> int:
    """Gazetteer: a name ends with a known surname."""
    return mention.kind == "name" and mention.words[-1] in lists.SURNAMES


def registered(mention: Mention) -> int:
    """Gazetteer: the value has a known TLD, card issuer, calling code or street type. Unknown IBAN countries get -1."""
    match mention.kind:
        case "email" | "spelled_email":
            return not lists.TOP_LEVEL_DOMAINS.isdisjoint(mention.words[-1:])
        case "card":
            return mention.value.startswith(lists.CARD_PREFIXES)
        case "phone":
            return mention.value.startswith(lists.CALLING_CODES)
        case "iban":
            return -(mention.value[:2] not in lists.IBAN_COUNTRIES)
        case kind:
            return kind == "address"


def impersonal(mention: Mention) -> int:
    """Gazetteer: the value belongs to an organisation, a role account or a private network."""
    match mention.kind:
        case "name":
            name_words = [*mention.words, *re.findall(r"^ ([A-Z]\w+)", mention.after)]
            return -any(word.lower() in lists.IMPERSONAL_WORDS for word in name_words)
        case "email" | "spelled_email":
            return -(not lists.ROLE_MAILBOXES.isdisjoint(mention.words[:1]))
        case "ip" | "ipv6":
            return -bool(
                (address := _parse_ip_address(mention.value)) and not address.is_global
            )
    return 0


def announced(mention: Mention) -> int:
    """Context: the value is preceded by a cue word for its kind of PII."""
    return not lists.CUES[mention.kind].isdisjoint(mention.lead)


def explained_away(mention: Mention) -> int:
    """Context: the value is preceded by a negative cue word, suggesting a version, order number or similar."""
    return -(not lists.NEGATIVE_CUES.isdisjoint(mention.lead[-2:]))


LABELERS = (
    well_formed,
    filler,
    embedded,
    given_name,
    surname,
    registered,
    impersonal,
    announced,
    explained_away,
)


def _parse_ip_address(
    value: str,
) -> ipaddress.IPv4Address | ipaddress.IPv6Address | None:
    try:
        return ipaddress.ip_address(value)
    except ValueError:
        return None
