"""Scores texts for toxicity by a lexicon whose terms are also found when they are misspelled.

The lexicon is learned from labelled documents, in whatever languages they have, on top of a few seed terms. Its
terms are whole words and stems. Each word of a text is matched by its Levenshtein automaton against the lexicon's
trie, and a hit counts by the term's weight, the edits it took, and whether its context quotes it or aims it at
someone. A small logistic model turns the amount and density of that evidence into a probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkeeper.llm.arrays import WordCache
from martkeeper.llm.batches import iter_slice_bounds, with_text_results
from martkeeper.llm.columns import sanitize_text
from martkeeper.llm.fuzzy_trie import MAX_EDITS, MAX_TERM_LETTERS, FuzzyTrie
from martkeeper.llm.logistic import fit_logistic, logit, sigmoid
from martkeeper.llm.word_context import WordsInContext
from martkeeper.sources.workspace import checkpoint

# Common English insults. Each counts as seen in ``_SEED_DOCUMENTS`` toxic documents, so labels can overrule it.
SEED_TERMS = tuple(
    "asshole bastard bitch cretin dickhead dumbass idiot imbecile jackass moron scumbag".split()
)
_SEED_PSEUDO_COUNT = 10

# Ends a term that stands for every longer word that begins with it. Normalised words never end in it.
STEM_WILDCARD = "*"
_STEM_LENGTHS = range(3, 9)
# Before any evidence, this share of all terms is taken to be abusive, and such a term to be this precise.
_ABUSIVE_SHARE, _ABUSIVE_PRECISION = 0.003, 0.8
_MIN_WEIGHT, _MIN_FUZZY_WEIGHT = 0.05, 0.4
# A term of so many letters tolerates one edit, and two.
_MIN_LENGTHS_FOR_EDITS = (5, 9)
_EDIT_DISCOUNT, _MISSPELLED_SHARE = 0.85, 0.1
_ADDED_WORDS, _MAX_PERCENT_PER_WORD = 20, 5
# The weights of ``Matcher.features`` before any labels: one plain insult in a short text suffices.
_PRIOR_COEFFICIENTS = np.array([-4.0, 2.0, 2.0, 0.5])
_RIDGE = 0.2


@dataclass(frozen=True)
class Lexicon:
    """Terms, with the numbers of ``toxic`` and ``clean`` documents that use each.

    ``near`` counts, per term and number of edits, the clean documents' words at that distance. ``base_rate`` is the
    toxic documents' share in the uses of an ordinary term.
    """

    terms: Sequence[str]
    toxic: np.ndarray
    clean: np.ndarray
    near: np.ndarray
    base_rate: float

    def weights(self) -> np.ndarray:
        """The evidence of a hit, per term and number of edits. A term among ordinary words must be hit exactly."""
        precision = self.toxic / (self.toxic + self.clean + 0.5)
        excess = np.maximum(precision - self.base_rate, 0) / (1 - self.base_rate)
        exact = (
            sigmoid(_abusive_log_odds(self.toxic, self.clean, self.base_rate))
            * excess**2
        )
        misspelled = _MISSPELLED_SHARE * np.maximum(self.toxic, 1)[:, None]
        edits = np.arange(MAX_EDITS + 1)
        weights = (
            exact[:, None]
            * _EDIT_DISCOUNT**edits
            * misspelled
            / (misspelled + self.near.cumsum(axis=1))
        )
        letters = np.array(
            [0 if term.endswith(STEM_WILDCARD) else len(term) for term in self.terms]
        )
        tolerated = (
            edits <= np.searchsorted(_MIN_LENGTHS_FOR_EDITS, letters, "right")[:, None]
        )
        return (
            weights
            * tolerated
            * (weights >= np.where(edits, _MIN_FUZZY_WEIGHT, _MIN_WEIGHT))
        )


class LexiconMatcher:
    """Measures the evidence of a lexicon in texts. A task matches each distinct word only once."""

    def __init__(self, lexicon: Lexicon):
        weights = lexicon.weights()
        used = np.flatnonzero(weights[:, 0])
        self.fuzzy_terms = np.flatnonzero(weights[:, 1])
        self._terms = pa.array(
            [lexicon.terms[term] for term in used], pa.large_string()
        )
        self._exact_weights, self._fuzzy_weights = (
            pa.array(weights[used, 0]),
            weights[self.fuzzy_terms],
        )
        tolerances = np.count_nonzero(self._fuzzy_weights, axis=1) - 1
        self.trie = FuzzyTrie(
            [lexicon.terms[term] for term in self.fuzzy_terms], tolerances
        )
        self._word_weights = WordCache(self._weigh)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: a constant, the strongest hit, the hits per word, and the hits of different words."""
        words = WordsInContext.of(texts)
        weights = self._word_weights(words.vocabulary).to_numpy().take(words.codes)
        hits = np.flatnonzero(weights)
        owners = words.owners[hits]
        evidence = weights[hits] * words.scores[hits]
        _, same_word, repeats = np.unique(
            owners << 32 | words.codes[hits], return_inverse=True, return_counts=True
        )

        strongest = np.zeros(len(texts))
        np.maximum.at(strongest, owners, evidence)
        # The added words keep one weak hit in a very short text from looking dense.
        lengths = np.bincount(words.owners, minlength=len(texts)) + _ADDED_WORDS
        percent = 100 * np.bincount(owners, evidence, len(texts)) / lengths
        variety = np.bincount(owners, evidence / repeats[same_word], len(texts))
        # Nor does one word that is repeated without end make a text dense.
        density = np.minimum(percent, _MAX_PERCENT_PER_WORD * variety)
        return np.stack(
            [np.ones(len(texts)), strongest, np.log1p(density), np.log1p(variety)],
            axis=1,
        )

    def _weigh(self, words: pa.Array) -> pa.Array:
        """Each word's strongest hit. Stems, and terms that tolerate no edit, need a lookup but no automaton."""
        forms = [
            words,
            *(
                pc.utf8_replace_slice(words, n, 2**31, STEM_WILDCARD)
                for n in _STEM_LENGTHS
            ),
        ]
        exact = [
            self._exact_weights.take(pc.index_in(form, self._terms))
            .fill_null(0)
            .to_numpy()
            for form in forms
        ]
        long_enough = (
            pc.utf8_length(words).to_numpy() > np.array([0, *_STEM_LENGTHS])[:, None]
        )
        weights = np.max(exact * long_enough, axis=0)
        numbers, terms, edits = self.trie.matches(words)
        np.maximum.at(weights, numbers, self._fuzzy_weights[terms, edits])
        return pa.array(weights)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    coefficients: np.ndarray


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the whole text, of any length, is toxic.

    Only the text is read. All texts without a hit, null and empty ones included, get the same low score.
    """
    matcher = LexiconMatcher(model.lexicon)
    coefficients = model.coefficients

    def score(texts: pa.Array) -> list[np.ndarray]:
        return [sigmoid(matcher.features(texts) @ coefficients)]

    return with_text_results(docs, text, score, "score double")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    seed_terms: Sequence[str] = SEED_TERMS,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Learn from the whole texts of at most ``max_examples`` of the ``labels`` (key, 0 or 1), chosen by a hash.

    Null labels are ignored, and copies of a text count once, as toxic if any of them is. The lexicon holds the
    ``max_terms`` best-attested terms. Without labels of both kinds, the model rests on the seed terms alone.
    """
    known = labels.select(key, (F.col(label) == 1).alias("toxic")).dropna()
    known = known.orderBy(F.xxhash64(key), "toxic").limit(max_examples)
    # The labels are broadcast, as the limit bounds them. Copies of a text are merged before they are shuffled.
    texts = docs.select(key, text).join(F.broadcast(known), key)
    examples = checkpoint(
        texts.groupBy(sanitize_text(text).alias("text")).agg(
            F.expr("bool_or(toxic) AS toxic")
        )
    )
    if examples.select("toxic").distinct().count() < 2:
        examples = examples.limit(0)

    lexicon = _learn_lexicon(examples, seed_terms, max_terms)
    return ToxicityModel(
        lexicon, _fit_monotonic(*_leave_one_out_features(examples, lexicon))
    )


def _fit_monotonic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Coefficients by which more evidence never lowers a score: a feature that would is left out."""
    active = np.ones(len(_PRIOR_COEFFICIENTS))
    while (
        fitted := fit_logistic(
            features * active, targets, _PRIOR_COEFFICIENTS * active, _RIDGE
        )
    )[1:].min() < 0:
        active[1 + fitted[1:].argmin()] = 0
    return fitted


def _abusive_log_odds(toxic, clean, base_rate: float):
    """That a term with these document counts, as arrays or columns, is abusive rather than ordinary."""
    for_toxic = _ABUSIVE_PRECISION / base_rate
    for_clean = (1 - _ABUSIVE_PRECISION) / (1 - base_rate)
    return (
        toxic * math.log(for_toxic)
        + clean * math.log(for_clean)
        + float(logit(_ABUSIVE_SHARE))
    )


def _learn_lexicon(
    examples: DataFrame, seed_terms: Sequence[str], max_terms: int
) -> Lexicon:
    words = (
        examples.mapInArrow(_count_words, "term string, toxic bigint, clean bigint")
        .groupBy("term")
        .sum()
    )
    words = checkpoint(words.toDF("term", "toxic", "clean"))
    counts = words.union(_count_stems(words))
    (base_rate,) = words.selectExpr(
        "least(coalesce((sum(toxic) + 1) / sum(toxic + clean), 0.1D), 0.5D)"
    ).first()
    seeded = F.col("term").isin(*seed_terms)
    # Terms that one clean document less would admit are needed to leave that document out.
    log_odds = _abusive_log_odds(
        F.col("toxic"), F.greatest(F.col("clean") - 1, F.lit(0)), base_rate
    )
    best = counts.where(seeded | (log_odds >= float(logit(_MIN_WEIGHT)))).orderBy(
        ~seeded, -log_odds, "term"
    )
    found = dict.fromkeys(seed_terms, (0, 0)) | {
        term: uses for term, *uses in best.limit(max_terms).collect()
    }

    toxic, clean = np.array(list(found.values()), float).reshape(-1, 2).T
    toxic += [_SEED_PSEUDO_COUNT * (term in seed_terms) for term in found]
    lexicon = Lexicon(
        list(found), toxic, clean, np.zeros((len(found), MAX_EDITS + 1)), base_rate
    )
    return replace(lexicon, near=_count_near_misses(words, lexicon))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean documents of each slice use each word, other than to quote it."""
    for batch in (
        batch[start:end]
        for batch in batches
        for start, end in iter_slice_bounds(batch["text"], 4 << 20)
    ):
        words = WordsInContext.of(batch["text"])
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        pairs = np.sort((words.owners << 32 | words.codes)[words.scores >= 1])
        owners, codes = np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32)
        uses = np.bincount(
            2 * codes + toxic[owners], minlength=2 * len(words.vocabulary)
        ).reshape(-1, 2)
        letters = pc.utf8_length(words.vocabulary).to_numpy()
        counts = pa.record_batch(
            {
                "term": words.vocabulary.cast(pa.string()),
                "toxic": uses[:, 1],
                "clean": uses[:, 0],
            }
        )
        yield counts.filter(
            uses.any(axis=1) & (letters > 0) & (letters <= MAX_TERM_LETTERS)
        )


def _count_stems(words: DataFrame) -> DataFrame:
    """The uses of the words that continue each stem.

    A stem gets no credit for its commonest continuation, which a longer term explains without taking in other words.
    """
    lengths = f"explode(filter(sequence({_STEM_LENGTHS[0]}, {_STEM_LENGTHS[-1]}), n -> n < length(term))) AS n"
    return (
        words.selectExpr("*", lengths)
        .groupBy(
            F.expr(f"left(term, n) || '{STEM_WILDCARD}' AS stem"),
            F.expr("substr(term, n + 1, 1)"),
        )
        .agg(F.expr("sum(toxic) AS toxic"), F.expr("sum(clean) AS clean"))
        .groupBy("stem")
        .agg(F.expr("sum(toxic) - max(toxic)"), F.expr("sum(clean)"))
    )


def _count_near_misses(words: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Per term and number of edits, how often clean documents use an ordinary word at that distance."""
    matcher = LexiconMatcher(lexicon)

    def near_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, terms, edits = matcher.trie.matches(batch["term"])
            uses = batch["clean"].take(numbers)
            yield pa.record_batch(
                {"term": matcher.fuzzy_terms[terms], "edits": edits, "clean": uses}
            )

    found = words.where("clean > toxic").mapInArrow(
        near_terms, "term bigint, edits bigint, clean bigint"
    )
    near = np.zeros_like(lexicon.near)
    for term, edits, uses in (
        found.where("edits > 0").groupBy("term", "edits").sum("clean").collect()
    ):
        near[term, edits] = uses
    return near


def _leave_one_out_features(
    examples: DataFrame, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Each example's features, with its own use taken off every count so that it looks new; and its label."""
    matchers = {
        True: LexiconMatcher(replace(lexicon, toxic=lexicon.toxic - 1)),
        False: LexiconMatcher(replace(lexicon, clean=np.maximum(lexicon.clean - 1, 0))),
    }

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, matcher in matchers.items():
                texts = batch["text"].filter(pc.equal(batch["toxic"], toxic))
                for start, end in iter_slice_bounds(texts):
                    yield pa.record_batch(
                        {
                            "row": [
                                [*row, float(toxic)]
                                for row in matcher.features(texts[start:end])
                            ]
                        }
                    )

    rows = sorted(
        row for (row,) in examples.mapInArrow(measure, "row array<double>").collect()
    )
    table = np.array(rows).reshape(-1, len(_PRIOR_COEFFICIENTS) + 1)
    return table[:, :-1], table[:, -1]
