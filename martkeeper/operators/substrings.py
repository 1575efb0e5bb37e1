"""Multi-pattern substring matching of a set of names against a text column."""

import json
import re
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkeeper.operators.columns import with_computed_once
from martkeeper.operators.joins import lookup_join
from martkeeper.sources.workspace import checkpoint

MAX_INLINE_NAMES = 10_000
_ANCHOR_LENGTH = 8


def with_names_in_text(
    df: DataFrame,
    key_col: str,
    text_col: str,
    names: DataFrame,
    max_inline: int = MAX_INLINE_NAMES,
) -> DataFrame:
    """Add a ``names`` column with the sorted, distinct names that occur as literal substrings of ``text_col``.

    ``df`` must be unique by ``key_col``, and ``names`` must have a single column. Up to ``max_inline`` names are
    inlined in the query plan, which avoids a shuffle. Larger sets are matched with a join, with the same result.
    """
    distinct_names = names.toDF("name").dropna().distinct()
    inline_names = {name for (name,) in distinct_names.take(max_inline + 1)}
    if len(inline_names) <= max_inline:
        return with_computed_once(
            df, names=_find_names_by_regex(text_col, inline_names)
        )
    matches = F.expr(
        f"filter(coalesce(_candidates, array()), name -> contains(`{text_col}`, name))"
    )
    candidates = df.join(
        _find_candidates_by_anchor(df, key_col, text_col, distinct_names),
        key_col,
        "left",
    )
    return with_computed_once(candidates, names=matches).drop("_candidates")


def _find_names_by_regex(text_col: str, names: set[str]) -> Column:
    """Match the longest name at each position in one regex scan, then add the names that are prefixes of a match."""
    prefixes = {
        name: [name[:end] for end in range(len(name) + 1) if name[:end] in names]
        for name in sorted(names)
    }
    prefix_map = F.from_json(F.lit(json.dumps(prefixes)), "map<string, array<string>>")
    longest_matches = F.array_distinct(
        F.regexp_extract_all(
            text_col, F.lit(f"(?=({_build_trie_pattern(list(prefixes))}))")
        )
    )
    matches = F.flatten(
        F.transform(longest_matches, lambda name: F.try_element_at(prefix_map, name))
    )
    return F.coalesce(F.sort_array(F.array_distinct(matches)), F.array())


def _build_trie_pattern(names: list[str]) -> str:
    """Build a longest-match regex from sorted ``names``, structured as a trie so shared prefixes are matched once."""
    branches = [
        re.escape(first_char) + _build_trie_pattern([name[1:] for name in group])
        for first_char, group in groupby(filter(None, names), key=lambda name: name[0])
    ]
    if "" in names:
        branches.append("")
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)


def _find_candidates_by_anchor(
    df: DataFrame, key_col: str, text_col: str, names: DataFrame
) -> DataFrame:
    """Return the names whose anchor occurs in each text. A name's anchor is its least frequent n-gram across names."""
    starts_expr = f"sequence(1, greatest(length(name) - {_ANCHOR_LENGTH} + 1, 1))"
    name_ngrams = names.selectExpr(
        "name",
        f"explode(transform({starts_expr}, at -> substr(name, at, {_ANCHOR_LENGTH}))) AS anchor",
    )
    ngram_counts = lookup_join(
        name_ngrams, name_ngrams.groupBy("anchor").count(), ["anchor"]
    )
    name_anchors = checkpoint(
        ngram_counts.groupBy("name").agg(
            F.expr("min(struct(count, anchor)).anchor AS anchor")
        )
    )
    anchor_lengths = [
        length
        for (length,) in name_anchors.selectExpr("length(anchor)").distinct().collect()
    ]
    ngram_arrays = [
        F.regexp_extract_all(text_col, F.lit(f"(?s)(?=(.{{{length}}}))"))
        for length in anchor_lengths
    ]
    text_ngrams = df.select(
        key_col, F.explode(F.array_distinct(F.concat(*ngram_arrays))).alias("anchor")
    )
    candidates = lookup_join(text_ngrams, name_anchors, ["anchor"], "inner")
    return candidates.groupBy(key_col).agg(
        F.expr("sort_array(collect_list(name)) AS _candidates")
    )
