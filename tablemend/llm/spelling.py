"""Group rare spelling variants under a frequent word at edit distance 1, using pivotal prefix filtering.

Based on Deng, Li and Feng, "A Pivotal Prefix Based Filtering Algorithm for String Similarity Search" (2014). Bigrams
are ordered by ascending frequency, and a word's three rarest form its *prefix*. Dynamic programming selects the two
disjoint prefix bigrams with the lowest total frequency as *pivots*. A single edit leaves at least one pivot intact and
shifts it by at most one position. So for any similar pair, the word whose prefix ends earlier in that order has a pivot
in the other's prefix. Pivots are joined to prefixes on bigram, position and word length, and the join condition
verifies the edit distance.

There are few distinct bigrams, so posting lists would grow linearly with the vocabulary and candidate pairs
quadratically. A single edit also leaves one half of a word unchanged, so each list is further partitioned by that half.
Neither filter produces false negatives.
"""

import math
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.llm.batches import map_texts, valid_text
from tablemend.operators.joins import lookup
from tablemend.sources.scratch import materialize

LETTER = r"[A-Za-zÀ-ÿ]"

NGRAM_SIZE = 2
NUM_PIVOTS = 2
PREFIX_LENGTH = 3
MIN_WORD_LENGTH = NGRAM_SIZE * NUM_PIVOTS

# These affect performance only, not results. Only the most frequent bigrams are counted; the rest sort first.
COUNTED_GRAMS = 1 << 16
BLOCK_SIZE = 1024
SAMPLING_FACTOR = 32
LONG_WORD_THRESHOLD = 256

_SIGNATURE_SCHEMA = "struct<last: bigint, prefix: array<int>, pivots: array<int>>"
_SIGNATURE_TYPE = pa.struct(
    {"last": pa.int64(), "prefix": pa.list_(pa.int32()), "pivots": pa.list_(pa.int32())}
)
_CODE_POINT_BITS = 21


def extract_word_occurrences(
    documents: DataFrame, min_length: int = 6, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return (doc_id, word) for every maximal run of at least ``min_length`` Latin-1 letters, with A-Z lowercased.

    Null and empty texts produce no rows, and duplicate rows are not deduplicated. Other columns are neither read nor
    returned.
    """
    matches = F.regexp_extract_all(
        valid_text(text), F.lit(f"{LETTER}{{{min_length},}}+"), 0
    )
    raw_word = F.col("run")
    word = F.when(F.lower(raw_word) == raw_word, raw_word).otherwise(
        F.translate(raw_word, ascii_uppercase, ascii_lowercase)
    )
    return (
        documents.select(F.col(key), F.explode(matches))
        .toDF("doc_id", "run")
        .select("doc_id", word.alias("word"))
    )


def choose_pivots(
    places: Sequence[int], costs: Sequence[int], num_pivots: int = NUM_PIVOTS
) -> tuple[int, ...]:
    """Select the ``num_pivots`` disjoint n-grams with the lowest total cost from the ascending positions ``places``."""
    # best[i] is the lowest-cost selection of the current size among the first i n-grams.
    best = [(0, ())] * (len(places) + 1)
    for _ in range(num_pivots):
        prev_best, best = best, [(math.inf, ())]
        for pos, cost in zip(places, costs):
            total_cost, selected = prev_best[
                sum(prev_pos + NGRAM_SIZE <= pos for prev_pos in places)
            ]
            best.append(min(best[-1], (total_cost + cost, (*selected, pos))))
    return best[-1][1]


class _SignatureBuilder:
    """Computes each word's prefix positions, pivot positions and the rank of its last prefix bigram."""

    def __init__(self, counts: Mapping[str, int]):
        self._counts = counts
        sorted_grams = sorted(counts, key=lambda gram: (counts[gram], gram))
        self._ranks = {
            gram: rank
            for rank, gram in enumerate(
                sorted_grams, 1 << NGRAM_SIZE * _CODE_POINT_BITS
            )
        }

    def _signature(self, word: str) -> tuple[int, list[int], tuple[int, ...]]:
        grams = [
            word[pos : pos + NGRAM_SIZE] for pos in range(len(word) - NGRAM_SIZE + 1)
        ]
        ranks = [
            self._ranks.get(gram) or ord(gram[0]) << _CODE_POINT_BITS | ord(gram[1])
            for gram in grams
        ]
        by_rank = sorted(range(len(grams)), key=ranks.__getitem__)
        prefix = sorted(by_rank[:PREFIX_LENGTH])
        last_rank = ranks[by_rank[PREFIX_LENGTH - 1]]
        # Include ties: an edit can add two occurrences of the last bigram before the one that is another word's pivot.
        ties = [
            pos
            for pos in by_rank[PREFIX_LENGTH : PREFIX_LENGTH + 2 * NGRAM_SIZE]
            if ranks[pos] == last_rank
        ]
        return (
            last_rank,
            prefix + ties,
            choose_pivots(prefix, [self._counts.get(grams[pos], 0) for pos in prefix]),
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        return pa.array(
            map(self._signature, words.to_pylist()), _SIGNATURE_TYPE, size=len(words)
        )


def _compute_signatures(words: DataFrame) -> DataFrame:
    grams = words.select(
        F.explode(F.regexp_extract_all("word", F.lit("(?s)(?=(..))."), 1)).alias("gram")
    )
    top_grams = (
        grams.groupBy("gram")
        .count()
        .orderBy(F.desc("count"), "gram")
        .limit(COUNTED_GRAMS)
    )
    signature = map_texts(
        words.sparkSession,
        "word",
        _SignatureBuilder(dict(top_grams.collect())),
        _SIGNATURE_SCHEMA,
    )
    return materialize(
        words.select("word", signature.alias("signature")).select("word", "signature.*")
    )


def _build_posting_columns(
    pos: Column, shift: Column, length: Column, in_head: Column
) -> list[Column | str]:
    """Build the posting for the bigram at ``pos``, keyed to match words of ``length`` with it at ``pos + shift``."""
    head_length = F.shiftright(length, 1)
    unchanged_half = F.when(in_head, F.left("word", head_length)).otherwise(
        F.right("word", length - head_length)
    )
    gram = F.substr("word", pos + 1, F.lit(NGRAM_SIZE))
    return [
        F.xxhash64(gram, pos + shift, length, in_head, unchanged_half).alias("list"),
        "word",
        "last",
    ]


def _explode_positions_and_halves(signatures: DataFrame, places: str) -> DataFrame:
    return signatures.withColumn("place", F.explode(places)).withColumn(
        "in_head", F.explode(F.lit([True, False]))
    )


def _build_prefix_postings(signatures: DataFrame) -> DataFrame:
    return _explode_positions_and_halves(signatures, "prefix").select(
        _build_posting_columns(
            F.col("place"), F.lit(0), F.length("word"), F.col("in_head")
        )
    )


def _build_pivot_postings(signatures: DataFrame) -> DataFrame:
    """Build a posting for every position a pivot can have in a word whose length differs by at most one code point.

    A pivot before the edit keeps its position, and one after it shifts by the length difference. For a pivot within
    the unchanged half, only one of these cases is possible.
    """
    pos, length_delta, shift, in_head = map(
        F.col, ("place", "growth", "shift", "in_head")
    )
    candidates = _explode_positions_and_halves(signatures, "pivots").withColumn(
        "growth", F.explode(F.lit([-1, 0, 1]))
    )
    candidates = candidates.withColumn(
        "shift", F.explode(F.array_distinct(F.array(F.lit(0), length_delta)))
    )
    length = F.length("word") + length_delta
    head_length = F.shiftright(length, 1)
    before_edit = in_head & (pos + NGRAM_SIZE <= head_length)
    after_edit = ~in_head & (pos + length_delta >= head_length)
    is_valid_shift = (
        F.when(before_edit, shift == 0)
        .when(after_edit, shift == length_delta)
        .otherwise(True)
    )
    return candidates.filter(is_valid_shift).select(
        _build_posting_columns(pos, shift, length, in_head)
    )


def _find_skewed_posting_lists(signatures: DataFrame, block_size: int) -> DataFrame:
    """Estimate the tile grid size (``rows`` by ``columns``) for each skewed posting list from a sample of words."""
    sample = signatures.filter(F.xxhash64("word") % SAMPLING_FACTOR == 0)
    postings = _build_pivot_postings(sample).select(
        "list", F.lit(True).alias("is_pivot")
    )
    postings = postings.union(
        _build_prefix_postings(sample).select("list", F.lit(False))
    )
    block_counts = (
        F.count_if(F.col("is_pivot") == side) * SAMPLING_FACTOR / block_size
        for side in (True, False)
    )
    grid_sizes = postings.groupBy("list").agg(
        *(F.greatest(F.ceil(count), F.lit(1)).cast("int") for count in block_counts)
    )
    return materialize(
        grid_sizes.toDF("list", "rows", "columns").filter(
            F.greatest("rows", "columns") > 1
        )
    )


def _assign_tiles(
    postings: DataFrame, skewed_lists: DataFrame, own: str, other: str
) -> DataFrame:
    """Salt the join key: hash each posting to one ``own`` block and replicate it across all ``other`` blocks."""
    own_blocks, other_blocks = (F.coalesce(side, F.lit(1)) for side in (own, other))
    salted = lookup(postings, skewed_lists, "list").withColumn(
        own, F.pmod(F.hash("word"), own_blocks)
    )
    replicated = salted.withColumn(
        other, F.explode(F.sequence(F.lit(0), other_blocks - 1))
    )
    return replicated.select(
        F.xxhash64("list", "rows", "columns").alias("tile"), "word", "last"
    )


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check whether two distinct words have edit distance 1.

    Very long words bypass Spark's ``levenshtein``, which would take quadratic time.
    """
    char_matches = F.zip_with(
        F.split(word, ""),
        F.split(other, ""),
        lambda left, right: left.eqNullSafe(right),
    )
    first_mismatch = F.array_position(char_matches, False).cast("int")
    suffix, other_suffix = (
        F.substr(
            source, first_mismatch + (F.length(source) >= F.length(target)).cast("int")
        )
        for source, target in ((word, other), (other, word))
    )
    return F.when(
        F.octet_length(word) < LONG_WORD_THRESHOLD, F.levenshtein(word, other, 1) == 1
    ).otherwise(suffix == other_suffix)


def find_similar_word_pairs(
    words: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return one (word, other) row per pair that differs by one inserted, deleted or substituted code point.

    ``words`` must be materialized, and its ``word`` values must be unique and at least four code points long.
    """
    signatures = _compute_signatures(words)
    skewed_lists = _find_skewed_posting_lists(signatures, block_size)
    pivots = _assign_tiles(
        _build_pivot_postings(signatures), skewed_lists, "rows", "columns"
    )
    prefixes = _assign_tiles(
        _build_prefix_postings(signatures), skewed_lists, "columns", "rows"
    ).toDF("other_tile", "other", "other_last")
    word, other, last_rank, other_last_rank = map(
        F.col, ("word", "other", "last", "other_last")
    )
    prefix_ends_first = (last_rank < other_last_rank) | (
        (last_rank == other_last_rank) & (word < other)
    )
    join_condition = (
        (F.col("tile") == F.col("other_tile"))
        & prefix_ends_first
        & _is_one_edit_apart(word, other)
    )
    # Force a sort-merge join: Spark estimates the postings' size from the input words and would broadcast too eagerly.
    return (
        pivots.join(prefixes.hint("merge"), join_condition)
        .select("word", "other")
        .distinct()
    )


def _aggregate_neighbours(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Return (word, n_near, best, best_n): each word's neighbour count and most frequent neighbour with its count."""
    reversed_pair = F.struct(F.col("other").alias("word"), F.col("word").alias("other"))
    symmetric_pairs = pairs.select(
        F.inline(F.array(F.struct("word", "other"), reversed_pair))
    )
    with_counts = lookup(symmetric_pairs, words, {"other": "word"})
    best = F.min(F.struct((-F.col("n")).alias("rarity"), "other"))["other"]
    return with_counts.groupBy("word").agg(
        F.count("*").alias("n_near"), best.alias("best"), F.max("n").alias("best_n")
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return (word, root) for words with a non-null ``form``, using pointer jumping.

    Each iteration doubles the number of hops. Counts strictly increase along a chain, so there are no cycles.
    """
    roots = forms.dropna(subset="form").select("word", F.col("form").alias("root"))
    while True:
        next_hops = materialize(lookup(roots, roots.toDF("root", "beyond"), "root"))
        if next_hops.dropna(subset="beyond").isEmpty():
            return next_hops.drop("beyond")
        roots = next_hops.select("word", F.coalesce("beyond", "root").alias("root"))


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    word: str = "word",
) -> DataFrame:
    """Return one row per word with at least ``min_length`` code points and ``min_count`` occurrences.

    Each row has the ``word``, its count ``n`` and ``n_near``, its number of neighbours at edit distance 1. ``form`` is
    the most frequent neighbour (ties broken by code point order), provided it is at least ``dominance`` times as
    frequent as the word. Otherwise ``form`` and its count ``form_n`` are null. ``root`` is the last word in the chain
    of ``form`` links.

    Every row of ``occurrences`` is counted, including duplicates. Null and empty words are dropped, and long words are
    not truncated. Other columns are neither read nor returned, and empty input produces no rows.
    """
    if min_length < MIN_WORD_LENGTH or dominance <= 1:
        raise ValueError(
            f"words need {MIN_WORD_LENGTH} code points for their pivots, and forms a dominance above 1"
        )
    counts = occurrences.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    is_valid_word = (F.length("word") >= min_length) & F.is_valid_utf8("word")
    # A single expression prevents predicate pushdown, which would validate the word once per occurrence.
    words = materialize(counts.filter(F.when(F.col("n") >= min_count, is_valid_word)))
    is_variant = F.col("best_n") >= dominance * F.col("n")
    forms = lookup(
        words,
        _aggregate_neighbours(find_similar_word_pairs(words), words),
        "word",
        one_to_one=True,
    ).withColumns(
        {
            "form": F.when(is_variant, F.col("best")),
            "form_n": F.when(is_variant, F.col("best_n")),
        }
    )
    forms = materialize(forms.drop("best", "best_n").fillna(0, "n_near"))
    with_roots = lookup(forms, _resolve_roots(forms), "word", one_to_one=True)
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
