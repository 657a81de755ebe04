"""Benchmark decontamination with spaced seeds, using only built-in Spark functions.

A seed hashes the tokens at a mask's ``#`` positions and ignores those at its ``.`` positions, so it tolerates
substitutions there. Benchmark and corpus seeds are joined, and the tokens around each hit are compared.
Tokens are lowercased runs of letters and digits, so whitespace and punctuation are ignored.
In scripts without spaces between words, each character and its combining marks form one token.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.algorithms.joins import join_summary
from courtflow.functions.numeric import flag
from courtflow.llm.corpus import row_key, drop_by_row_key
from courtflow.llm.workspace import Workspace
from courtflow.sources.scratch import materialize

# The Bloom filter has at most 2^22 rows of two bigints, regardless of benchmark size.
_FILTER_ROW_BITS = 22

_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Bopomofo",
    "Yi",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
    "Tai_Le",
    "New_Tai_Lue",
    "Tai_Tham",
    "Tai_Viet",
    "Javanese",
    "Balinese",
    "Buginese",
)
# Unicode assigns no specific script to the Japanese closing, repetition, length and voicing marks.
_JAPANESE_SIGNS = r"\x{3006}\x{3031}-\x{3035}\x{30FC}\x{FF70}\x{FF9E}\x{FF9F}"
_UNSPACED = "".join(rf"\p{{Is{name}}}" for name in _UNSPACED_SCRIPTS) + _JAPANESE_SIGNS
# Unspaced scripts have no letters below U+0E00, so most characters can skip the script lookup.
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[\x00-\x{{0DFF}}[^{_UNSPACED}]]]+|[\p{{L}}\p{{M}}\p{{N}}]\p{{M}}*"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if ``window`` aligned tokens match with at most ``substitutions`` mismatches.

    Items too short for that must match in full. Items shorter than ``min_tokens`` could match by chance,
    so they count only if they equal the entire document. The masks must detect every such overlap.
    """

    window: int = 13
    substitutions: int = 2
    min_tokens: int = 8
    masks: tuple[str, ...] = ("#######", "###.#.###", "###.#....###")
    token_pattern: str = _TOKEN_PATTERN

    def __post_init__(self):
        if not all(mask.startswith("#") for mask in self.masks) or self.window > 32:
            raise ValueError(
                "Masks must start with '#', and the window must be at most 32 tokens."
            )
        if min(map(len, self.masks)) > self.min_tokens:
            raise ValueError("One mask must be no longer than min_tokens.")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"No mask survives substitutions at {mismatch_positions}."
                )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    Columns are ``doc_id``, ``item_id``, ``matched_tokens`` (in the best window), ``first_token`` and
    ``last_token`` (zero-based bounds of the overlaps in the document) and ``row_key``. Null or tokenless
    texts never match. Duplicate rows count once, and ids may be null.
    """
    item_seeds = materialize(_build_item_seeds(benchmark, rule))
    hits = _find_candidate_seeds(docs, item_seeds, rule).join(
        item_seeds, _is_seed_match(rule)
    )
    return (
        _verify_matches(hits, rule)
        .groupBy("row_key", "item_id")
        .agg(
            F.max("matched_tokens").alias("matched_tokens"),
            F.min("first_token").alias("first_token"),
            F.max("last_token").alias("last_token"),
        )
        .select(
            "row_key.doc_id",
            "item_id",
            "matched_tokens",
            "first_token",
            "last_token",
            "row_key",
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` (the number of overlapping items) for each input row.

    ``item_id`` is the smallest overlapping item id, and ``first_token`` and ``last_token`` span all
    overlaps. These three columns are null for clean documents.
    """
    overlaps = (
        find_benchmark_overlaps(docs, benchmark, rule)
        .groupBy("row_key")
        .agg(
            F.count("*").alias("n_items"),
            F.min("item_id").alias("item_id"),
            F.min("first_token").alias("first_token"),
            F.max("last_token").alias("last_token"),
        )
    )
    return join_summary(
        docs.select(row_key().alias("row_key")), overlaps, "row_key", "left"
    ).select(
        "row_key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "item_id",
        "first_token",
        "last_token",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows that overlap no benchmark item, unchanged.

    The semi-join stops at each seed's first overlap, so a prompt shared by many items and many
    documents does not cause a join explosion.
    """
    with Workspace(docs.sparkSession, "decontamination") as workspace:
        item_seeds = workspace.stage(
            _build_item_seeds(benchmark, rule).drop("item_id").distinct()
        ).rows
        # Materialize the seeds, or Spark pushes the semi-join below context extraction and shuffles entire texts.
        doc_seeds = workspace.stage(_find_candidate_seeds(docs, item_seeds, rule)).rows
        has_overlap = _match_bitmask(
            lambda bits: reduce(
                operator.or_,
                (_is_overlap(w, rule) for w in _window_bitmasks(bits, rule)),
            )
        )
        contaminated = doc_seeds.join(
            item_seeds, _is_seed_match(rule) & has_overlap, "left_semi"
        )
        return drop_by_row_key(
            docs, materialize(contaminated.select("row_key").distinct())
        )


def _build_item_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    seeds = _generate_seeds(benchmark.select("item_id", "text"), rule).select(
        "item_id", "seed", "length", _context_tokens(rule)
    )
    return seeds.toDF("item_id", "item_seed", "item_length", "item_context").distinct()


def _find_candidate_seeds(
    docs: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the document seeds that pass the Bloom filter, with their context. No other seeds reach a shuffle."""
    seeds = _generate_seeds(docs.select(row_key().alias("row_key"), "text"), rule)
    return _apply_bloom_filter(seeds, item_seeds).select(
        "row_key", "seed", "length", "place", _context_tokens(rule).alias("context")
    )


def _token_at(offset: int) -> Column:
    """Return the token at ``offset`` from the seed's position, or null if out of bounds."""
    return F.get("tokens", F.col("place") + offset)


def _generate_seeds(texts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Generate one seed row per token position and mask."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(rule.token_pattern), 0)
    tokenized = texts.withColumn(
        "tokens", F.transform(words, lambda word: F.xxhash64(word))
    ).drop("text")
    # With an inner explode, Spark would tokenize each text again just to check that it has tokens.
    exploded_tokens = F.posexplode_outer("tokens").alias("place", "token")
    positions = tokenized.select("*", F.size("tokens").alias("length"), exploded_tokens)
    seeds = F.array(
        *(_seed_hash(mask_index, mask) for mask_index, mask in enumerate(rule.masks))
    )
    return positions.withColumn("seed", F.explode(seeds)).filter(
        F.col("seed").isNotNull()
    )


def _seed_hash(mask_index: int, mask: str) -> Column:
    """Hash the masked tokens. Null if the mask overruns the text, except at position 0 so short texts get a seed."""
    has_seed = (F.col("place") + len(mask) <= F.col("length")) | (F.col("place") == 0)
    return F.when(
        has_seed, F.xxhash64(F.lit(mask_index), *map(_token_at, _mask_offsets(mask)))
    )


def _context_tokens(rule: OverlapRule) -> Column:
    """Return the tokens of all windows containing the seed's first token, null-padded before the start of the text."""
    num_preceding = F.least("place", F.lit(rule.window - 1))
    padding = F.array_repeat(
        F.lit(None).cast("bigint"), rule.window - 1 - num_preceding
    )
    return F.concat(
        padding,
        F.slice(
            "tokens", F.col("place") - num_preceding + 1, num_preceding + rule.window
        ),
    )


def _apply_bloom_filter(seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Prefilter seeds with a blocked Bloom filter of the item seeds: no false negatives and few false positives."""
    seed = F.col("seed")
    word_index = F.shiftrightunsigned(seed, 64 - _FILTER_ROW_BITS)
    bit_positions = (
        F.shiftright(seed, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = (
        item_seeds.withColumnRenamed("item_seed", "seed")
        .groupBy(word_index.alias("word"))
        .agg(F.bit_or(bits).alias("bits"))
    )
    has_all_bits = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(bits) == bits
    )
    return seeds.join(F.broadcast(bloom_filter), has_all_bits, "left_semi")


def _is_seed_match(rule: OverlapRule) -> Column:
    item_length = F.col("item_length")
    return (F.col("seed") == F.col("item_seed")) & (
        (item_length >= rule.min_tokens) | (item_length == F.col("length"))
    )


def _match_bitmask(finish: Callable[[Column], Column] | None = None) -> Column:
    """Build a bitmask of the positions where the document and item contexts match, then apply ``finish`` if given."""
    # Unrolled per position, this would be inlined into the seed loop's generated code, making it too large to compile.
    matches = F.zip_with(
        "context",
        "item_context",
        lambda doc_token, item_token: flag(doc_token == item_token),
    )
    return F.aggregate(
        F.reverse(matches),
        F.lit(0).cast("bigint"),
        lambda acc, bit: 2 * acc + bit,
        finish,
    )


def _window_bitmasks(match_bits: Column, rule: OverlapRule) -> list[Column]:
    return [
        F.shiftright(match_bits, start).bitwiseAND(2**rule.window - 1)
        for start in range(rule.window)
    ]


def _is_overlap(window_bits: Column, rule: OverlapRule) -> Column:
    return F.bit_count(window_bits) >= F.least(
        "item_length", F.lit(rule.window - rule.substitutions)
    )


def _verify_matches(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row for each window around a hit that has enough matching tokens."""
    compared = hits.select(
        "row_key", "item_id", "item_length", "place", _match_bitmask().alias("agreeing")
    )
    windows = _window_bitmasks(F.col("agreeing"), rule)
    window_bits = F.col("window")
    window_start = F.col("place") + 1 - rule.window + F.col("start")
    return (
        compared.select("*", F.posexplode(F.array(*windows)).alias("start", "window"))
        .filter(_is_overlap(window_bits, rule))
        .withColumns(
            {
                "matched_tokens": F.bit_count(window_bits),
                "first_token": window_start
                + _highest_bit(window_bits.bitwiseAND(-window_bits)),
                "last_token": window_start + _highest_bit(window_bits),
            }
        )
    )


def _highest_bit(bits: Column) -> Column:
    return F.length(F.bin(bits)) - 1
