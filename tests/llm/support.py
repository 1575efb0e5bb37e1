"""Synthetic text, edge-case rows and reference implementations shared by the corpus operator tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Per synthetic language: real stop words, and the syllables used to generate all other words.
_LANGUAGES = {
    "en": ("the of and to in is that it", "th er on an ing ed sh ly wh ea ble"),
    "de": ("der die und das ist nicht mit", "sch ung keit ei ch ge ver ü ö tz pf"),
    "fr": ("le la de et un que dans pour", "eau oi é è ç ment eux ai elle ou tre"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\0",
    "é",
    "😀" * 3,
    "x" * 30_000,
    "1 " * 15_000,
    "a\u00a0b\u2028c\x1cd",
]

# Names that operators use for output or intermediate columns.
_CONFLICTING_COLUMNS = """
    id ids decoded spans score kept quality votes n_words lang_pred bucket tile side weight node leader class_id count
    copies fingerprint piece pieces start length offset sequence_id group bin row document toxic language draw vector
    codes host path rule action verdict target mentions
""".split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    stop_words, syllables = (part.split() for part in _LANGUAGES[language])

    def generate_word() -> str:
        word = (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        return word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 2, 1])[0]

    return "".join(generate_word() for _ in range(num_words)).strip()


def replace_words(text: str, num_replacements: int, seed: int = 0) -> str:
    """Replace ``num_replacements`` randomly chosen words of ``text`` with random strings."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = "".join(rng.choices("bcdfgaeiou", k=7))
    return " ".join(words)


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    languages: Sequence[str | None] = (),
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    rows = zip(texts, languages or [None] * len(texts), strict=True)
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [dict(doc_id=n, text=text, lang=lang) for n, (text, lang) in enumerate(rows)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("clash").alias(name)
            for name in [*_CONFLICTING_COLUMNS, "a.b c"]
            if name not in df.columns
        ),
    )


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples (or scalars, for a single column), sorted by the first column of ``df``."""
    rows = sorted(df.select(df.columns[0], *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def weighted_jaccard(left: str | None, right: str | None) -> float:
    def count_shingles(words: list[str]) -> Counter:
        return Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    left = count_shingles(split_words(left))
    right = count_shingles(split_words(right))
    return (left & right).total() / max((left | right).total(), 1)


def connected_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
