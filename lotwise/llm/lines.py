"""Fuzzy line deduplication using only DataFrame functions.

Lines are lowercased and stripped of punctuation, then linked if their edit similarity meets a threshold. Only the
first occurrence of each connected component is kept. The components match those of an all-pairs comparison, at
every line length.

One edit changes at most n of a line's n-grams, which bounds how many of them a similar line can be missing. A line
with more unshared n-grams than that bound has no match, which filters out most of a corpus. For the rest, prefix
filtering applies: by the pigeonhole principle, similar lines share one of their rarest n-grams, so only lines that
do so need to be compared.

A large cluster of near-duplicates would still produce many pairs. Each line is therefore first compared with one
candidate per rare n-gram and per SimHash block, which connects most of a cluster. If many pairs still remain,
each line is compared with its top candidates before the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import (
    ColumnOrName,
    to_column,
    with_pushdown_barrier,
    let,
    coalesce_zero,
)
from lotwise.llm.documents import join_by_key, to_keyed_rows, from_keyed_rows
from lotwise.llm.linking import resolve_components
from lotwise.llm.packed_grams import PackedNgrams, run_length_sql
from lotwise.primitives.tables import append, lookup, semi_join_large_table, semi_join
from lotwise.session import (
    AGG_FALLBACK_THRESHOLD_KEY,
    prefer_small_hash_joins,
    limit_shuffle_partition_size,
    with_setting,
)
from lotwise.sources.scratch import materialize, materialize_and_clean_up

# A SimHash is stored as four 64-bit parts, each split into non-overlapping blocks.
SIMHASH_COLUMNS = tuple(f"part{number}" for number in range(4))

# Word separators: all non-alphanumeric Latin-1 characters, plus general and East Asian punctuation. Java
# matches individually listed characters with a bitmap, which is several times faster than Unicode classes.
_LATIN_PUNCTUATION = "".join(
    f"\\x{code:02x}"
    for code in range(256)
    if not chr(code).isalnum() and chr(code) != " "
)
_UNICODE_PUNCTUATION = "\\u2000-\\u206f\\u3000-\\u3003"
_UNICODE_PUNCTUATION_LEAD_BYTES = (b"\xe2", b"\xe3")

# Vote counts for two bits are packed into the 32-bit lanes of one long. No line has enough words to overflow them.
_LANE_MASK = 0x00000001_00000001
# Partial counts for eight bits are first packed into the 8-bit lanes of one long, in batches small enough to fit.
_TALLY_LANES = 0x01010101_01010101
_WORDS_PER_TALLY = 127

# N-gram sizes for prefiltering and candidate generation. Longer n-grams are more often unique to a line. Shorter
# ones better separate lines that only share a passage. Neither size affects the result.
_SIFTING_GRAM, _PAIRING_GRAM = 4, 2
# The n-grams of a corpus are several times its size, so only one shard of them is kept on disk at a time.
_PREFILTER_PASSES = 2
# Sample one in this many lines to detect frequent n-grams that would skew a bucket. Only affects load balancing.
_LINES_PER_PROBE = 200

# N-gram counts are capped at this many bits when ranking by frequency.
_COUNT_BITS = 20
# A task collects ranks in memory for up to this many lines, then falls back to sort-based aggregation.
_MAX_COLLECTED_LINES = 20_000

# Components are split into this many groups, and each line picks its best candidate from each group.
_MAX_TOP_CANDIDATES = 8

# Word bitmap: each word of a line sets one bit in one of these columns.
_BITMAP_COLUMNS = tuple(f"marks{number}" for number in range(8))


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for matching near-duplicate lines.

    Two lines match if their word-level edit similarity, relative to the longer line, is at least `percent`. The
    other fields do not affect the result, only which pairs are compared first: those whose 256-bit SimHashes
    share a block of `block_bits` bits and have a Hamming distance of at most `max_bits`.
    """

    percent: int = 80
    block_bits: int = 32
    max_bits: int = 64

    def __post_init__(self):
        if not 0 < self.percent <= 100 or not 0 < self.block_bits <= 64:
            raise ValueError(
                "the percentage must be from 1 to 100, and a block must have from 1 to 64 bits"
            )


def dedup_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove near-duplicate lines from `text`, keeping the first of each cluster by `doc_id` and line number.

    Adds or overwrites `n_lines` and `removed_lines` (zero-based line numbers). Lines containing only whitespace
    and punctuation are always kept. A null text stays null, and a text with all lines removed becomes empty.
    Rows with a null or duplicate id are treated as separate documents, ordered as in `to_keyed_rows`.
    """
    return from_keyed_rows(
        _remove_duplicate_lines(docs, match),
        docs,
        n_lines=F.col("n_lines"),
        removed_lines=F.col("removed"),
    )


def drop_repeated_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Like `dedup_lines`, but keep the schema of `docs` and drop rows that deduplication reduces to whitespace."""
    deduped_df = _remove_duplicate_lines(docs, match).withColumn(
        "text", with_pushdown_barrier(F.col("text"))
    )
    return from_keyed_rows(
        deduped_df.where((F.size("removed") == 0) | F.col("text").rlike(r"\S")), docs
    )


def normalise_line(line: ColumnOrName) -> Column:
    """Split a line into lowercase words without punctuation."""
    return F.array_remove(F.split(_normalise_to_string(to_column(line)), " "), "")


def compute_simhashes(
    lines: DataFrame, id_cols: Sequence[str], *, with_marks: bool = False
) -> DataFrame:
    """Return `id_cols` and the SimHash parts of each line, computed over its distinct `words`.

    If `with_marks` is set, the same pass also returns the distinct word count (`voters`) and the word bitmap.
    """
    is_short = F.size("words") <= _WORDS_PER_TALLY
    simhashes = append(
        _short_line_simhashes(lines.where(is_short), id_cols),
        _long_line_simhashes(lines.where(~is_short), id_cols),
    )
    return simhashes if with_marks else simhashes.select(*id_cols, *SIMHASH_COLUMNS)


def within_edit_distance(one: Column, other: Column, max_edits: Column) -> Column:
    """Return whether the edit distance between two word arrays is at most `max_edits`.

    Spark's Levenshtein function takes strings, so each word is encoded as one character using 18 bits of its hash.
    It runs in quadratic time, so the common prefix and suffix, which cannot add to the distance, are stripped
    first. It is skipped entirely if the number of positional mismatches is already within the limit.
    """

    def strip_prefix_and_reverse(pair: Column) -> Column:
        mismatches = F.concat(
            F.zip_with(pair[0], pair[1], lambda left, right: ~left.eqNullSafe(right)),
            F.lit([True]),
        )
        first_mismatch = F.array_position(mismatches, True).cast("int")
        return let(
            first_mismatch,
            lambda start: F.transform(
                pair, lambda words: F.reverse(F.slice(words, start, F.size(words)))
            ),
        )

    def encode_words(words: Column) -> Column:
        utf8_hex = F.transform(
            words,
            lambda word: F.hex(
                F.xxhash64(word).bitwiseAND(0x3F3F3F).bitwiseOR(0xF1808080)
            ),
        )
        return F.unhex(F.array_join(utf8_hex, "")).cast("string")

    def is_within_limit(pair: Column) -> Column:
        return (
            F.call_function(
                "levenshtein",
                encode_words(pair[0]),
                encode_words(pair[1]),
                max_edits.cast("int"),
            )
            >= 0
        )

    mismatch_count = F.size(
        F.array_remove(
            F.zip_with(one, other, lambda left, right: left.eqNullSafe(right)), True
        )
    )
    return (mismatch_count <= max_edits) | let(
        let(
            let(F.array(one, other), strip_prefix_and_reverse), strip_prefix_and_reverse
        ),
        is_within_limit,
    )


def _count_bit_votes(lines: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Aggregate each batch of a line's distinct words into a count (`voters`), eight tallies per part and a bitmap."""
    hash_exprs = [
        f"xxhash64({part_index}, word) AS {part}"
        for part_index, part in enumerate(SIMHASH_COLUMNS)
    ]
    tally_exprs = [
        f"sum(shiftright({part}, {shift}) & {_TALLY_LANES}) {part}_{shift}"
        for part in SIMHASH_COLUMNS
        for shift in range(8)
    ]
    bitmap_exprs = [
        f"bit_or(IF(pmod(shiftright(hash, 6), {len(_BITMAP_COLUMNS)}) = {index}, shiftleft(1L, int(hash & 63)), 0)) {name}"
        for index, name in enumerate(_BITMAP_COLUMNS)
    ]
    return (
        lines.select(
            *id_cols, F.posexplode(F.array_distinct("words")).alias("at", "word")
        )
        .selectExpr(
            *id_cols,
            f"at DIV {_WORDS_PER_TALLY} AS batch",
            "xxhash64(word) AS hash",
            *hash_exprs,
        )
        .groupBy(*id_cols, "batch")
        .agg(F.expr("count(*) AS voters"), *map(F.expr, tally_exprs + bitmap_exprs))
    )


def _majority_bits_sql(prefix: str, word_count_col: str, lane_mask: int) -> str:
    """Build SQL for the bits set by a majority of words, from packed counts in columns `<prefix>0`, `<prefix>1`, etc."""
    lane_width = 64 // lane_mask.bit_count()
    # Adding the bias carries into a lane's second-highest bit if and only if more than half of the words set its bit.
    bias = f"({2 ** (lane_width - 2) - 1} - {word_count_col} DIV 2) * {lane_mask}"
    return " | ".join(
        f"shiftleft(shiftright({prefix}{shift} + {bias}, {lane_width - 2}) & {lane_mask}, {shift})"
        for shift in range(lane_width)
    )


def _short_line_simhashes(lines: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Compute SimHashes for lines whose words fit in a single batch."""
    part_exprs = [
        f"{_majority_bits_sql(f'{part}_', 'voters', _TALLY_LANES)} AS {part}"
        for part in SIMHASH_COLUMNS
    ]
    return _count_bit_votes(lines, id_cols).selectExpr(
        *id_cols, "voters", *_BITMAP_COLUMNS, *part_exprs
    )


def _long_line_simhashes(lines: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Compute SimHashes for lines whose vote counts must be summed across batches."""
    part_structs = [
        f"struct({part_index} AS part, {', '.join(f'{part}_{shift} AS tally{shift}' for shift in range(8))})"
        for part_index, part in enumerate(SIMHASH_COLUMNS)
    ]
    vote_aggs = [
        F.expr(
            f"sum(shiftright(tally{shift % 8}, {shift - shift % 8}) & {0xFF * _LANE_MASK}) AS votes{shift}"
        )
        for shift in range(32)
    ]
    part_aggs = [
        F.expr(f"max(IF(part = {part_index}, bits, NULL)) AS {part}")
        for part_index, part in enumerate(SIMHASH_COLUMNS)
    ]
    bitmap_aggs = [F.bit_or(name).alias(name) for name in _BITMAP_COLUMNS]
    return (
        _count_bit_votes(lines, id_cols)
        .selectExpr(
            *id_cols,
            "voters",
            *_BITMAP_COLUMNS,
            f"inline(array({', '.join(part_structs)}))",
        )
        .groupBy(*id_cols, "part")
        .agg(F.sum("voters").alias("voters"), *bitmap_aggs, *vote_aggs)
        .withColumn("bits", F.expr(_majority_bits_sql("votes", "voters", _LANE_MASK)))
        .groupBy(*id_cols)
        .agg(F.max("voters").alias("voters"), *bitmap_aggs, *part_aggs)
    )


def _normalise_to_string(line: Column) -> Column:
    """Return a line's normalised words joined by spaces. The regex skips single spaces, which avoids most matches."""

    def strip_punctuation(chars: str) -> Column:
        return F.trim(
            F.regexp_replace(F.lower(line), f"[{chars} ](?:[{chars} ]+|(?<! ))", " ")
        )

    has_general, has_east_asian = (
        F.contains(line.cast("binary"), F.lit(lead_byte))
        for lead_byte in _UNICODE_PUNCTUATION_LEAD_BYTES
    )
    return F.when(
        has_general | has_east_asian,
        strip_punctuation(_LATIN_PUNCTUATION + _UNICODE_PUNCTUATION),
    ).otherwise(strip_punctuation(_LATIN_PUNCTUATION))


def _remove_duplicate_lines(docs: DataFrame, match: LineMatchConfig) -> DataFrame:
    keyed_df = to_keyed_rows(docs)
    with limit_shuffle_partition_size(docs.sparkSession), prefer_small_hash_joins(
        docs.sparkSession
    ):
        removals = materialize_and_clean_up(
            docs.sparkSession,
            lambda: _find_lines_to_remove(keyed_df.select("key", "text"), match),
        )

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    return join_by_key(keyed_df, removals, "left").select(
        "row",
        F.when(F.isnull("removed"), F.col("text"))
        .otherwise(let(F.split("text", "\n"), join_remaining_lines))
        .alias("text"),
        F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "key", F.posexplode_outer(F.split("text", "\n")).alias("number", "line")
    )


def _find_lines_to_remove(texts: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the line numbers to remove for each affected `key`. A `node` is the 64-bit hash of a normalised line."""
    lines = materialize_and_clean_up(
        texts.sparkSession, lambda: _build_prefiltered_nodes(texts, match)
    )
    occurrences = lines.where("number IS NOT NULL").select("key", "number", "node")
    exact_duplicates = lines.where("times > 1").selectExpr("node", "node AS component")
    near_duplicates = _similar_lines(
        lines.where("line IS NOT NULL").select("node", "length", "line"), match
    )
    components = (
        append(exact_duplicates, near_duplicates)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
    duplicate_occurrences = materialize(
        lookup(occurrences, components, "node").drop("node")
    )
    first_occurrences = duplicate_occurrences.groupBy("component").agg(
        F.min(F.struct("key", "number")).alias("keeper")
    )
    return (
        lookup(duplicate_occurrences, first_occurrences, "component")
        .where("struct(key, number) <> keeper")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("number")).alias("removed"))
    )


def _build_prefiltered_nodes(texts: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return occurrences and duplicated nodes without their text, plus the lines that pass the prefilter.

    No other text needs to stay on disk.
    """
    lines = materialize_and_clean_up(
        texts.sparkSession, lambda: _occurrences_and_nodes(texts), bulky=True
    )
    without_text = lines.where("times IS NULL OR times > 1").drop(
        "length", "line", "serial"
    )
    return append(
        without_text, _prefilter_lines(lines.where("times IS NOT NULL"), match)
    )


def _occurrences_and_nodes(texts: DataFrame) -> DataFrame:
    """Return one row per line occurrence, and one per distinct `line` with its count (`times`) and a compact `serial`."""
    # Both row types share one aggregation, so the text is normalised once with no intermediate materialization.
    stack_expr = "stack(2, key, number, NULL, NULL, NULL, plain) AS (key, number, line)"
    grouped = (
        _explode_lines(texts)
        .withColumn("plain", with_pushdown_barrier(_normalise_to_string(F.col("line"))))
        .where("plain <> ''")
        .selectExpr("*", "xxhash64(plain) node")
        .selectExpr("node", stack_expr)
        # If the line were an aggregated value instead of a grouping key, Spark would sort all the text twice.
        .groupBy("node", "key", "number", "line")
        .count()
    )
    node_exprs = {
        "times": F.col("count"),
        "length": F.expr("octet_length(line) - octet_length(replace(line, ' ')) + 1"),
        "serial": F.monotonically_increasing_id(),
    }
    node_columns = {
        name: F.when(F.isnull("number"), expr) for name, expr in node_exprs.items()
    }
    return grouped.withColumns(node_columns).drop("count")


def _with_words(lines: DataFrame) -> DataFrame:
    # Without the barrier, the line would be split again for each of its n-grams.
    return lines.withColumn("words", with_pushdown_barrier(F.split("line", " "))).drop(
        "line"
    )


def _explode_ngrams(lines: DataFrame, n: int) -> DataFrame:
    """Return one row per n-gram hash (`gram`). Both ends are padded with empty words, so each word is in `n` n-grams."""
    word_exprs = [f"coalesce(get(words, at - {offset}), '')" for offset in range(n)]
    positions = lines.withColumn(
        "at", F.expr(f"explode(sequence(0, length + {n - 2}))")
    )
    return positions.withColumn(
        "gram", with_pushdown_barrier(F.xxhash64(*map(F.expr, word_exprs)))
    ).drop("words", "at")


def _ngram_filter_bounds(max_n: int, match: LineMatchConfig) -> tuple[int, Column]:
    """Return the largest n up to `max_n` at which similar lines must share an n-gram, and how many may be missing.

    The bound applies to the n-grams of a line of `length` words. It also holds against a longer line, since each
    extra word adds one n-gram and allows at most one more to be changed.
    """
    max_edit_percent = 100 - match.percent
    n = min(max_n, 100 // max(max_edit_percent, 1))
    return n, F.expr(f"length * {n * max_edit_percent}L DIV 100")


def _prefilter_lines(nodes: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return `node`, `length` and `line` for each distinct line that may have a near-duplicate."""
    n, max_missing = _ngram_filter_bounds(_SIFTING_GRAM, match)
    # A line can only match exactly if no edit is allowed even against a line one word longer.
    eligible_lines = nodes.where(f"(length + 1) * {100 - match.percent}L >= 100")
    candidate_serials = materialize(
        append(
            eligible_lines.select("serial", "length"),
            _count_shared_ngrams(eligible_lines, n),
        )
        .groupBy("serial")
        .agg(F.max("length").alias("length"), F.sum("shared").alias("shared"))
        .where(F.col("length") + (n - 1) - coalesce_zero("shared") <= max_missing)
        .select("serial")
    )
    return semi_join_large_table(eligible_lines, candidate_serials, "serial").select(
        "node", "length", "line"
    )


def _count_shared_ngrams(lines: DataFrame, n: int) -> DataFrame:
    """Return partial counts that sum, per `serial`, to the number of the line's n-grams `shared` with another line.

    Hash collisions can only cause false positives, never rule out a candidate.
    """
    packed = PackedNgrams(lines, n, _LINES_PER_PROBE, _PREFILTER_PASSES)

    def same_gram_sql(position: str) -> str:
        return f"{packed.gram(f'get(entries, {position}) ^ entry')} = 0"

    def count_shared_in_shard(shard: int) -> DataFrame:
        # Other lines' entries for the same n-gram sort immediately before or after a run of identical entries.
        with packed.buckets(shard) as buckets:
            return materialize(
                buckets.selectExpr("*", "posexplode(entries) AS (at, entry)")
                .where(
                    f"bucket < 0 OR {same_gram_sql('at - 1')} OR {same_gram_sql('at + 1')}"
                )
                .where("NOT get(entries, at + 1) <=> entry")
                .withColumn(
                    "times", with_pushdown_barrier(F.expr(run_length_sql("entries")))
                )
                .where(
                    f"bucket < 0 OR {same_gram_sql('at - times')} OR {same_gram_sql('at + 1')}"
                )
                .groupBy(F.expr(f"{packed.serial('entry')} AS serial"))
                .agg(F.sum("times").alias("shared"))
            )

    return append(*map(count_shared_in_shard, range(_PREFILTER_PASSES)))


def _rarest_ngram_postings(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Build postings for each line's rarest n-grams (one more than a match may be missing), keeping shared ones.

    All lines use the same ranking, so the rarest n-gram that two similar lines share is posted for both. A missing
    n-gram counts once for each time it occurs in the line. The `leader` is the smallest node in a `bucket`.
    """
    n, max_missing = _ngram_filter_bounds(_PAIRING_GRAM, match)
    ngrams = _explode_ngrams(_with_words(lines), n)
    # A rank packs the count into the high bits and the hash into the low bits. Collisions only add candidate pairs.
    rank_expr = f"shiftleft(least(count, {2**_COUNT_BITS - 1}), {63 - _COUNT_BITS}) | (gram & {2 ** (63 - _COUNT_BITS) - 1})"
    ranks = (
        ngrams.groupBy("gram")
        .count()
        .where("count > 1")
        .selectExpr("gram", f"{rank_expr} AS rank")
    )
    # N-grams that occur only once have no rank, but they are the rarest and so count towards the prefix.
    prefix_length = F.greatest(
        max_missing + 1 - (F.col("length") + (n - 1) - F.size("ranks")), F.lit(0)
    ).cast("int")
    with with_setting(
        lines.sparkSession, AGG_FALLBACK_THRESHOLD_KEY, _MAX_COLLECTED_LINES
    ):
        postings = materialize(
            lookup(ngrams, ranks, "gram")
            .repartition("node")
            .groupBy("node", "length")
            .agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
            .select(
                "node",
                F.explode_outer(
                    F.array_distinct(F.slice("ranks", 1, prefix_length))
                ).alias("bucket"),
            )
            .where("bucket IS NOT NULL")
        )
    return _with_bucket_leader(postings)


def _with_bucket_leader(postings: DataFrame) -> DataFrame:
    """Keep the postings of buckets with multiple nodes, and add each bucket's smallest node as `leader`."""
    node_bounds = postings.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    return lookup(postings, node_bounds.where("leader < last").drop("last"), "bucket")


def _build_word_bitmaps(lines: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return the `length` and word bitmap of each `node`, taken from the SimHash output in `signatures`.

    A highly repetitive line sets few bits, so words that occur at least `repeats` times also set a bit in a
    separate bitmap, `refrain`.
    """
    bitmaps = signatures.selectExpr(
        "node", "length", "int(length DIV voters) AS repeats", *_BITMAP_COLUMNS
    )
    frequent_word_bitmaps = (
        lookup(lines, bitmaps.where("repeats > 1").select("node", "repeats"), "node")
        .selectExpr("node", "repeats", "explode(split(line, ' ')) AS word")
        .groupBy("node", "repeats", F.xxhash64("word").alias("hash"))
        .count()
        .where("count >= repeats")
        .groupBy("node")
        .agg(F.expr("bit_or(shiftleft(1L, int(hash & 63))) AS refrain"))
    )
    return lookup(bitmaps, frequent_word_bitmaps, "node", "left").withColumn(
        "refrain", coalesce_zero("refrain")
    )


def _max_matching_words_sql(one: str, other: str) -> str:
    """Build SQL for an upper bound on how many words of one line match another, given their bitmap column prefixes."""
    # A bit set by only one line represents at least one word that the other line cannot match.
    unmatched_bit_count = " + ".join(
        f"bit_count({one}{name} & ~{other}{name})" for name in _BITMAP_COLUMNS
    )
    other_bitmap_union = " | ".join(other + name for name in _BITMAP_COLUMNS)
    return f"{one}length - greatest({unmatched_bit_count}, {one}repeats * bit_count({one}refrain & ~({other_bitmap_union})))"


def _simhash_block_postings(simhashes: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return one posting per block of each SimHash."""
    bucket_exprs = ", ".join(
        f"xxhash64({part_index * 64 + start}, shiftrightunsigned(shiftleft({part}, {start}), {64 - match.block_bits}))"
        for part_index, part in enumerate(SIMHASH_COLUMNS)
        for start in range(0, 65 - match.block_bits, match.block_bits)
    )
    return simhashes.selectExpr("node", f"explode(array({bucket_exprs})) AS bucket")


def _join_leader_features(postings: DataFrame, features: DataFrame) -> DataFrame:
    """Join each node's `features` with those of each of its bucket leaders, nested in the `other` struct."""
    pairs = postings.where("node <> leader").select("node", "leader").distinct()
    return lookup(
        lookup(pairs, features, "node"),
        features.selectExpr("node AS leader", "struct(*) other"),
        "leader",
    )


def _similar_lines(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    postings = materialize_and_clean_up(
        lines.sparkSession, lambda: _rarest_ngram_postings(lines, match)
    )
    signatures = materialize(
        compute_simhashes(_with_words(lines), ["node", "length"], with_marks=True)
    )
    simhashes = signatures.select("node", *SIMHASH_COLUMNS)
    bitmaps = materialize(_build_word_bitmaps(lines, signatures))
    max_matching_words = f"least({_max_matching_words_sql('', 'other.')}, {_max_matching_words_sql('other.', '')})"

    def filter_by_upper_bound(pairs: DataFrame) -> DataFrame:
        return pairs.where(
            f"{max_matching_words} * 100L >= greatest(length, other.length) * {match.percent}L"
        )

    def to_edges(pairs: DataFrame) -> DataFrame:
        return pairs.selectExpr(
            "least(node, other.node) AS src", "greatest(node, other.node) AS dst"
        )

    def verify_edges(candidates: DataFrame) -> DataFrame:
        line_texts = lines.select("node", "line")
        max_edits = F.expr(
            f"greatest(size(one), size(other)) * {100 - match.percent}L DIV 100"
        )
        return (
            lookup(candidates.distinct(), line_texts.toDF("src", "one"), "src")
            .transform(lookup, line_texts.toDF("dst", "other"), "dst")
            .withColumn("one", with_pushdown_barrier(F.split("one", " ")))
            .withColumn("other", with_pushdown_barrier(F.split("other", " ")))
            .withColumn(
                "is_close",
                with_pushdown_barrier(
                    within_edit_distance(F.col("one"), F.col("other"), max_edits)
                ),
            )
            .where("is_close")
            .select("src", "dst")
        )

    def build_candidate_pairs(
        minority_postings: DataFrame, bucket_postings: DataFrame
    ) -> DataFrame:
        other_struct = F.struct(
            "node", "component", "length", "repeats", "refrain", *_BITMAP_COLUMNS
        ).alias("other")
        other_features = lookup(bucket_postings, bitmaps, "node").select(
            "bucket", other_struct
        )
        pairs = lookup(
            lookup(minority_postings, bitmaps, "node"), other_features, "bucket"
        )
        return filter_by_upper_bound(pairs.where("component <> other.component"))

    def compare_all(
        minority_postings: DataFrame, bucket_postings: DataFrame
    ) -> DataFrame:
        return verify_edges(
            to_edges(build_candidate_pairs(minority_postings, bucket_postings))
        )

    def compare_top_candidates(
        minority_postings: DataFrame, bucket_postings: DataFrame
    ) -> DataFrame:
        grouped_pairs = build_candidate_pairs(
            minority_postings, bucket_postings
        ).groupBy("node", F.pmod("other.component", F.lit(_MAX_TOP_CANDIDATES)))
        top_candidates = grouped_pairs.agg(
            F.expr(
                f"max_by(other.node, {max_matching_words} / greatest(length, other.length)) AS partner"
            )
        )
        return verify_edges(
            top_candidates.selectExpr(
                "least(node, partner) src", "greatest(node, partner) dst"
            )
        )

    hamming_distance = " + ".join(
        f"bit_count({part} ^ other.{part})" for part in SIMHASH_COLUMNS
    )
    simhash_pairs = _join_leader_features(
        _with_bucket_leader(_simhash_block_postings(simhashes, match)), simhashes
    ).where(f"{hamming_distance} <= {match.max_bits}")
    ngram_pairs = filter_by_upper_bound(_join_leader_features(postings, bitmaps))
    initial_edges = verify_edges(to_edges(simhash_pairs).union(to_edges(ngram_pairs)))
    return resolve_components(
        postings.drop("leader"), initial_edges, compare_all, compare_top_candidates
    )
