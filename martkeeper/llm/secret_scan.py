"""Finds credentials in texts by their form and by their randomness, in built-in functions and without a shuffle.

Three patterns find the known forms. Beyond them, every long run of key characters is a candidate. A window slides
over it, updating the character counts and the Shannon entropy by the one character that enters and the one that
leaves. The candidate is a secret if some window reaches the threshold of its character class, unless the
allow-list explains it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkeeper.llm.columns import sanitize_text, with_struct_fields
from martkeeper.llm.spans import find_match_spans, redact_spans
from martkeeper.operators.columns import let

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")
WINDOW = 20

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"
_CANDIDATE = f"[A-Za-z0-9+/_-]{{{WINDOW},}}={{0,2}}"

# Character classes, narrowest first: the pattern of a whole candidate, and the bits per character that about 97 of
# 100 random windows reach. Digits alone, or letters of one case alone, are numbers and words and have no class.
CHARSET_ENTROPY_THRESHOLDS = (
    ("^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]++$", 3.0),
    ("^(?=.*[0-9])(?=.*[A-Za-z])(?:[0-9a-z_-]++|[0-9A-Z_-]++)=*$", 3.45),
    ("^(?=.*[a-z])(?=.*[A-Z])", 3.7),
)

# Strings that look random but are no secrets: UUIDs, integrity hashes, placeholders, spelled-out alphabets, and
# identifiers or paths made of words and short numbers.
ALLOW_LIST = (
    "(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "^sha(?:1|256|384|512)-",
    "(?i)example|sample|dummy|placeholder|changeme|redacted|xxxxxx",
    "(?i)abcdefgh|01234567|12345678",
    "^(?:[A-Z]?[a-z]{3,}+|[A-Z][a-z]{1,2}(?=[A-Z][a-z]|$)|[0-9]{1,8}+|[/_+-]"
    "|(?<![A-Za-z0-9])(?:[A-Z]++|[a-z]++)[0-9]?(?![A-Za-z0-9]))++$",
)


def find_secrets(
    docs: DataFrame, text: str = "text", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Add the ``spans`` of the secrets in each whole text, ordered by start and then as in ``KINDS``.

    ``assign`` is a password, secret, token or API key being given a value of six or more characters, ``access`` a
    cloud access key id, ``hex`` 24 or more lower-case hex digits, and ``entropy`` a random-looking string in which
    no pattern of ``allow_list`` is found. Spans of different kinds may overlap. A null or empty text has none.
    """
    return with_struct_fields(
        docs, F.struct(_find_secret_spans(text, allow_list).alias("spans"))
    )


def redact_secrets(
    docs: DataFrame, text: str = "text", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Mask all that ``find_secrets`` finds. No row goes, and a text without secrets, or a null one, is unchanged."""
    return docs.withColumn(
        text,
        let(
            _find_secret_spans(text, allow_list),
            lambda spans: redact_spans(F.col(text), spans),
        ),
    )


def _find_secret_spans(text: str, allow_list: Sequence[str]) -> Column:
    def is_random(value: Column) -> Column:
        threshold = F.coalesce(
            *(
                F.when(value.rlike(pattern), bits)
                for pattern, bits in CHARSET_ENTROPY_THRESHOLDS
            )
        )
        allowed = (
            value.rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
            if allow_list
            else F.lit(False)
        )
        return let(
            threshold,
            lambda bits: F.when(
                bits.isNotNull() & ~allowed, max_window_entropy(value) >= bits
            ),
        )

    def search(whole: Column) -> Column:
        def found(
            kind: str, pattern: str, holds: Callable[[Column], Column] = F.isnotnull
        ) -> Column:
            matches = F.filter(
                find_match_spans(whole, pattern), lambda match: holds(match["value"])
            )
            order = F.lit(KINDS.index(kind)).alias("order")
            return F.transform(
                matches,
                lambda m: F.struct(
                    m["start"].alias("start"), order, m["end"].alias("end")
                ),
            )

        return F.concat(
            found("assign", _ASSIGNMENT, _has_min_value_length),
            found("access", _ACCESS_KEY),
            found("hex", _HEX),
            found("entropy", _CANDIDATE, is_random),
        )

    ordered = F.sort_array(let(sanitize_text(text), search))
    kinds = F.lit(list(KINDS))
    return F.transform(
        ordered,
        lambda span: span.withField("kind", kinds[span["order"]]).dropFields("order"),
    )


def _has_min_value_length(assignment: Column) -> Column:
    return (
        F.length(F.regexp_extract(assignment, _ASSIGNMENT, 2)) >= _MIN_ASSIGNED_LENGTH
    )


def max_window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest entropy, in bits per character, of any ``window`` neighbouring characters of an ASCII string.

    It is null for a shorter string. The entropy is ``log2(window) - sum(n * log2(n)) / window`` over the counts
    ``n``, so a step changes two terms of that sum.
    """

    def term(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def state(counts: Column, total: Column, lowest: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), lowest.alias("lowest")
        )

    def recount(old: Column, code: Column, change: int) -> Column:
        # The counts are the characters of a string, since one of those can be replaced without a loop over the rest.
        count = F.ascii(F.substring(old["counts"], code, 1))
        counts = F.overlay(old["counts"], F.char(count + change), code)
        return state(
            counts,
            old["total"] + let(count, lambda n: term(n + change) - term(n)),
            old["lowest"],
        )

    def slide(codes: Column) -> Column:
        def step(old: Column, i: Column) -> Column:
            shrunk = F.when(i >= window, recount(old, codes[i - window], -1)).otherwise(
                old
            )
            grown = let(shrunk, lambda known: recount(known, codes[i], 1))
            full = i >= window - 1
            return let(
                grown,
                lambda new: new.withField(
                    "lowest", F.least(new["lowest"], F.when(full, new["total"]))
                ),
            )

        empty = state(
            F.repeat(F.char(F.lit(0)), 127), F.lit(0.0), F.lit(None).cast("double")
        )
        return F.aggregate(F.transform(codes, lambda _, i: i), empty, step)["lowest"]

    return (
        F.log2(F.lit(window))
        - let(F.transform(F.split(value, ""), lambda c: F.ascii(c)), slide) / window
    )
