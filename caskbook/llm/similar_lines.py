"""Remove near-duplicate lines with an exact set-similarity join, using only built-in Spark functions.

With tokens sorted by ascending frequency, two lines can be similar only if their prefixes share a token. Candidate
pairs must also pass length and positional filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008) and a bitmap filter (Sandes, Teodoro and Melo, 2017). The filters have no false negatives. The
remaining candidates are verified against the actual words.

One earlier match is enough to remove a line, so large groups of similar lines are never compared pairwise. Lines with
identical token sets are deduplicated before the join. All sets are first joined with only the earliest set of each
group, which resolves most near duplicates, and only the unresolved sets are then joined with all sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.llm.frames import (
    DOCUMENT_KEY,
    WHITESPACE_PATTERN,
    PassthroughFrame,
    StagingTables,
    with_columns_once,
    select_valid_documents,
    join_lines_except,
    union_all,
    join_document_results,
)
from caskbook.operators.joins import can_broadcast, lookup_join, with_join_hint
from caskbook.session import configured
from caskbook.sources.scratch import MaterializedTable

# Token frequencies are counted in hash slots, at most 64 MB per task. Collisions overestimate frequencies, which adds
# candidates but never drops a match: prefix filtering is correct for any token order shared by all lines.
MIN_SLOT_BITS, MAX_SLOT_BITS = 12, 23
_LINES_PER_SLOT = 4
_LANE_BITS = 4
_MAX_COUNT = 2**32 - 1
_CLASS_BITS = 8
_SHORT_LINE_TOKENS = 72
_UNROLLED_TOKENS, _BLOCK_TOKENS = 160, 8

# The join processes one shard of the tokens per pass, so only that shard's shuffle data is on disk at a time.
JOIN_PASSES = 2

# Minimum number of sets with the same min and max prefix token that form a group (keyed by the ``crowd`` column).
MIN_GROUP_SIZE = 8

_JOIN_SETTINGS = {
    # The staging tables contain mostly hashes, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Hashes are truncated to 32 bits by a cast, and token counts may overflow.
    "spark.sql.ansi.enabled": "false",
    # Keep batches of texts and token arrays small enough to fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.inMemoryColumnarStorage.batchSize": "500",
}

_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
_SIGNATURE_COLUMNS = ["size", "parity", "upper_parity"]


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove from ``text`` each line whose Jaccard similarity to any earlier line is at least ``threshold``.

    A line's tokens are its distinct lowercase words. Lines are ordered by document id, then by line number, and an
    earlier line counts as a match even if it is removed too. Different texts with the same id are ordered by hash.
    Lines with no words are kept, as are all lines of a row with a null id. Adds ``n_lines`` (0 for a null text) and
    ``n_lines_removed``; a text whose lines are all removed becomes an empty string.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    with StagingTables(docs.sparkSession) as staging, configured(
        docs.sparkSession, _JOIN_SETTINGS
    ):
        removed = _LineSimilarityJoin(
            select_valid_documents(docs),
            Fraction(threshold).limit_denominator(10_000),
            staging,
        ).later_matches()
        removed_by_doc = removed.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set("line_no").alias("removed")
        )
        results = StagingTables(docs.sparkSession).save(
            removed_by_doc, bytes=F.sum(4 * F.size("removed"))
        )

    passthrough = PassthroughFrame(docs, "doc_id", "text")
    return passthrough.finish(
        join_document_results(passthrough.rows, results).withColumn(
            "lines", F.split("text", "\n")
        ),
        text=F.when(F.isnull("removed"), F.col("text")).otherwise(
            join_lines_except(F.col("lines"), F.col("removed"))
        ),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"),
        n_lines_removed=F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
    )


class _LineSimilarityJoin:
    """Similarity self-join over the lines of a corpus. ``_sets`` holds the first line for each distinct token set."""

    def __init__(self, docs: DataFrame, threshold: Fraction, staging: StagingTables):
        self._steps = staging
        self._part = threshold.numerator
        self._whole = threshold.denominator
        self._docs = docs
        with _persist_on_disk(_hash_lines(docs)) as hashed:
            self._lines = staging.save(
                self._described(_sort_tokens_by_frequency(hashed, staging))
            ).rows

        duplicate_groups = _first_line_per_group(
            self._lines.select("*", "fingerprint.*"), ["high", "low"], 2, staging
        )
        self._repeated = staging.save(
            duplicate_groups.select(
                F.struct("high", "low").alias("fingerprint"), "first"
            )
        )
        self._sets = (
            self._with_first()
            .filter("first IS NULL OR id = first.id")
            .drop("fingerprint", "first")
        )

    def later_matches(self) -> DataFrame:
        """Return the keys of all lines that match an earlier line.

        Persisted sets are read without column pruning, so persisting pays off only if computing them needs a shuffle.
        """
        with (
            nullcontext()
            if can_broadcast(self._repeated.size)
            else _persist_on_disk(self._sets)
        ):
            resolved = self._verified(self._pairs_with_leaders())
            flags = resolved.rows.select("id", F.lit(True).alias("settled"))
            sets = self._sets.join(with_join_hint(flags, resolved.size), "id", "left")
            shards = (
                self._open_pairs(sets.fillna(False, "settled"), shard)
                for shard in range(JOIN_PASSES)
            )
            other_matches = self._verified(
                union_all(self._steps.save(pairs).rows for pairs in shards),
                skip=resolved,
            )

        duplicates = self._with_first().filter(
            F.struct(*_LINE_KEY) != F.col("first.place")
        )
        return union_all(
            lines.select(*_LINE_KEY)
            for lines in (duplicates, resolved.rows, other_matches.rows)
        )

    def _with_first(self) -> DataFrame:
        return lookup_join(
            self._lines,
            self._repeated.rows,
            "fingerprint",
            size=self._repeated.size,
            spread="id",
        )

    def _described(self, lines: DataFrame) -> DataFrame:
        """Compute the per-line columns that the candidate filters need.

        Each token flips one bit of a 128-bit bitmap. ``parity`` is the XOR of its two halves, which is selective enough
        for short lines. Long lines also store the upper half as ``upper_parity``.
        """
        tokens = F.col("tokens")
        size = F.size("tokens").cast("long")
        parity = _xor_of_tokens("shiftleft(1L, int({token}))")
        upper_parity = _xor_of_tokens(
            "shiftleft(shiftright({token}, 32) & 1L, int({token}))"
        )
        max_missing = F.floor(size * (self._whole - self._part) / self._whole).cast(
            "int"
        )
        prefix = F.slice(tokens, 1, max_missing + 1).cast("array<int>")
        return lines.select(
            F.monotonically_increasing_id().alias("id"),
            *_LINE_KEY,
            F.struct(
                F.xxhash64(tokens).alias("high"), F.xxhash64(size, tokens).alias("low")
            ).alias("fingerprint"),
            size.alias("size"),
            parity.alias("parity"),
            F.when(size > _SHORT_LINE_TOKENS, upper_parity).alias("upper_parity"),
            prefix.alias("prefix"),
            F.xxhash64(F.array_min(prefix), F.array_max(prefix)).alias("crowd"),
        )

    def _pairs_with_leaders(self) -> DataFrame:
        """Return candidate pairs between all sets and the earliest set of each group."""
        groups = self._steps.save(
            _first_line_per_group(self._sets, ["crowd"], MIN_GROUP_SIZE, self._steps)
        )
        leaders = self._lines.join(
            with_join_hint(groups.rows.select("first.id"), groups.size), "id"
        )
        indexed = self._steps.save(_prefix_postings(leaders))
        pairs = (
            _prefix_postings(self._sets)
            .alias("b")
            .join(with_join_hint(indexed.rows.alias("a"), indexed.size), "token")
        )
        return self._candidates(pairs.filter(F.col("a.id") != F.col("b.id")))

    def _open_pairs(self, sets: DataFrame, shard: int) -> DataFrame:
        """Return candidate pairs for one token shard, excluding pairs in which both sets are already resolved.

        If both sets are unresolved, the smaller is side ``a``, which can use a shorter prefix. The join key includes a
        size band: side ``b`` uses its own, and side ``a`` is replicated to every band the length and positional filters
        allow. Bands are computed before the tokens are exploded because logarithms are expensive.
        """
        size = F.col("size")
        is_in_shard = F.pmod("token", F.lit(JOIN_PASSES)) == shard
        min_size = F.when(
            F.col("settled"), F.ceil(size * self._part / self._whole)
        ).otherwise(size)
        max_size = F.floor(size * self._whole / self._part)
        banded = sets.withColumn(
            "band", F.explode(F.sequence(_size_band(min_size), _size_band(max_size)))
        )
        banded = banded.withColumn(
            "smallest", F.greatest(min_size, F.expr("shiftleft(1L, int(band))"))
        )
        may_match = self._suffices(size - F.col("position"), size + F.col("smallest"))
        indexed = _prefix_postings(banded, "settled", "band", "smallest").filter(
            is_in_shard & may_match
        )
        probes = _prefix_postings(
            sets.filter("NOT settled").withColumn("band", _size_band(size)), "band"
        ).filter(is_in_shard)
        indexed, probes = (
            side.withColumn("token", F.hash("token", "band"))
            for side in (indexed, probes)
        )

        a_size, b_size = F.col("a.size"), F.col("b.size")
        is_smaller = (a_size < b_size) | (
            (a_size == b_size) & (F.col("a.id") < F.col("b.id"))
        )
        pairs = probes.alias("b").join(indexed.alias("a").hint("merge"), "token")
        return self._candidates(pairs.filter(F.col("a.settled") | is_smaller))

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        """Apply the length, positional and bitmap filters to pairs joined on a token.

        Each is an upper bound on the overlap. It cannot exceed the smaller set's size, or the tokens in either set from
        the first common token onward. Each differing bitmap bit also implies a token that is in only one of the sets.
        """
        a_size, b_size = F.col("a.size"), F.col("b.size")
        length_bound = F.least(a_size, b_size)
        position_bound = F.least(
            a_size - F.col("a.position"), b_size - F.col("b.position")
        )
        upper_diff = F.coalesce(
            F.col("a.upper_parity").bitwiseXOR(F.col("b.upper_parity")), F.lit(0)
        )
        lower_diff = (
            F.col("a.parity").bitwiseXOR(F.col("b.parity")).bitwiseXOR(upper_diff)
        )
        bitmap_bound = F.shiftright(
            a_size + b_size - F.bit_count(upper_diff) - F.bit_count(lower_diff), 1
        )
        for max_overlap in (length_bound, position_bound, bitmap_bound):
            pairs = pairs.filter(self._suffices(max_overlap, a_size + b_size))
        return pairs.select(
            F.least("a.id", "b.id").alias("a_id"),
            F.greatest("a.id", "b.id").alias("b_id"),
        )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether ``overlap`` shared tokens meet the Jaccard threshold, using integer arithmetic."""
        return overlap * (self._part + self._whole) >= size_sum * self._part

    def _verified(
        self, candidates: DataFrame, skip: MaterializedTable | None = None
    ) -> MaterializedTable:
        """Verify candidates and return the ``id`` and line key of each match's later set, unless it is in ``skip``."""
        pairs = self._steps.save(candidates.distinct()).rows
        line_ids = self._steps.save(
            pairs.select(F.explode(F.array("a_id", "b_id")).alias("id")).distinct()
        )
        line_keys = self._lines.join(
            with_join_hint(line_ids.rows, line_ids.size), "id"
        ).groupBy("doc_id")
        line_keys = line_keys.agg(
            F.collect_list(F.struct("variant", "line_no", "id", "size")).alias("wanted")
        )
        texts = self._docs.withColumnRenamed("variant", "own").join(
            with_join_hint(line_keys, line_ids.size), "doc_id"
        )
        lines = with_columns_once(texts, lines=F.split("text", "\n")).select(
            "doc_id", "own", "lines", F.inline("wanted")
        )
        line_texts = lines.filter("variant = own").selectExpr(
            *_LINE_KEY, "id", "size", "lines[line_no] AS line"
        )
        line_texts = self._steps.save(line_texts.distinct()).rows

        for side in "ab":
            line = F.struct(F.struct(*_LINE_KEY, "id").alias("set"), "size", "line")
            lookup = line_texts.select(
                F.col("id").alias(f"{side}_id"), line.alias(side)
            )
            pairs = pairs.join(lookup.hint("merge"), f"{side}_id")
        pairs = pairs.withColumn("later", F.greatest("a.set", "b.set")).select(
            "later.*", "a", "b"
        )
        if skip:
            pairs = pairs.join(
                with_join_hint(skip.rows.select("id"), skip.size), "id", "left_anti"
            )

        shared_tokens = F.array_remove(
            F.array_intersect(_tokenize_line("a.line"), _tokenize_line("b.line")), ""
        )
        pairs = with_columns_once(pairs, shared=F.size(shared_tokens).cast("long"))
        matches = pairs.filter(
            self._suffices(F.col("shared"), F.col("a.size") + F.col("b.size"))
        )
        return self._steps.save(matches.select("id", *_LINE_KEY).distinct())


def _xor_of_tokens(template: str) -> Column:
    """XOR a SQL expression over ``tokens``. ``template`` has a ``{token}`` placeholder and must propagate nulls.

    Spark interprets the lambda in ``aggregate`` instead of compiling it. The leading tokens are therefore unrolled into
    blocks that support codegen and are skipped for shorter lines; only the remaining tokens go through the lambda.
    """
    blocks = []
    for offset in range(0, _UNROLLED_TOKENS, _BLOCK_TOKENS):
        terms = (
            template.format(token=f"get(tokens, {offset + i})")
            for i in range(_BLOCK_TOKENS)
        )
        blocks.append((offset, " ^ ".join(f"coalesce({term}, 0L)" for term in terms)))
    tail = f"slice(tokens, {_UNROLLED_TOKENS + 1}, size(tokens))"
    blocks.append(
        (
            _UNROLLED_TOKENS,
            f"aggregate({tail}, 0L, (bits, token) -> bits ^ {template.format(token='token')})",
        )
    )
    return F.expr(
        " ^ ".join(
            f"IF(size(tokens) > {offset}, {block}, 0L)" for offset, block in blocks
        )
    )


def _prefix_postings(sets: DataFrame, *extra_cols: str) -> DataFrame:
    return sets.select(
        "id",
        *_SIGNATURE_COLUMNS,
        *extra_cols,
        F.posexplode("prefix").alias("position", "token"),
    )


def _size_band(size: Column) -> Column:
    return F.floor(F.log2(size))


@contextmanager
def _persist_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a reused DataFrame on executor disks. Lost partitions are recomputed.

    The cache copies an array as a single block, whereas Parquet encodes and decodes it element by element.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist(blocking=True)


def _first_line_per_group(
    lines: DataFrame, keys: list[str], min_lines: int, staging: StagingTables
) -> DataFrame:
    """Return the ``first`` line (its ``place`` key and ``id``) of each group with at least ``min_lines`` lines.

    Spark uses a sort-based aggregate for the minimum of a struct, but not of a number. To sort fewer rows, find each
    group's earliest document first and compare only the lines in that document.
    """
    groups = lines.groupBy(keys).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("lines")
    )
    large_groups = staging.save(
        groups.filter(F.col("lines") >= min_lines).drop("lines")
    )
    first_doc_lines = lines.join(
        with_join_hint(large_groups.rows, large_groups.size),
        [*keys, "doc_id"],
        "left_semi",
    )
    return first_doc_lines.groupBy(keys).agg(
        F.min(F.struct(F.struct(*_LINE_KEY).alias("place"), "id")).alias("first")
    )


def _tokenize_line(line_col: str) -> Column:
    """Split a line into lowercase words. The result may include empty strings.

    Most lines contain no whitespace other than spaces, which are the fastest to split on. Other whitespace is detected
    in the raw bytes, which is several times faster than a regex on the decoded text.
    """
    lowered = F.lower(line_col)
    encoded = F.col(line_col).cast("binary")
    has_other_whitespace = reduce(
        or_, (F.contains(encoded, F.lit(char.encode())) for char in "\t\x0b\x0c\r")
    )
    return F.when(has_other_whitespace, F.split(lowered, WHITESPACE_PATTERN)).otherwise(
        F.split(lowered, " ")
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    hashes = F.transform(_tokenize_line("line"), lambda word: F.xxhash64(word))
    return lines.select(
        *_LINE_KEY,
        F.array_except(hashes, F.array(F.xxhash64(F.lit("")))).alias("hashes"),
    )


def _sort_tokens_by_frequency(lines: DataFrame, staging: StagingTables) -> DataFrame:
    """Return each non-blank line's sorted ``tokens``, encoded as a frequency class (high bits) and hash (low bits)."""
    slot_bits = min(
        max((lines.count() // _LINES_PER_SLOT).bit_length(), MIN_SLOT_BITS),
        MAX_SLOT_BITS,
    )
    masks = staging.save(_frequency_class_masks(lines, slot_bits)).rows

    def encode_token(token: Column) -> Column:
        # Spark sorts an array in place only if its element type is non-nullable.
        return F.coalesce(
            token.bitwiseXOR(
                F.col("masks")[F.shiftrightunsigned(token, 64 - slot_bits)]
            ),
            F.lit(0),
        )

    non_blank = lines.filter(F.size("hashes") > 0).withColumn("masks", masks.scalar())
    return non_blank.select(
        *_LINE_KEY, F.sort_array(F.transform("hashes", encode_token)).alias("tokens")
    )


def _frequency_class_masks(lines: DataFrame, slot_bits: int) -> DataFrame:
    """Return a single row with an array of per-slot XOR masks that turn a token's top byte into its frequency class.

    A token's slot is its top ``slot_bits`` bits, and the class is twice the log2 of the slot's count across all lines.
    Shuffle cost grows with row count, so adjacent slots are counted as lanes of one row, with two lanes packed per sum.
    Counts therefore overflow at 2**32, which, like a slot collision, can only add candidates. Row ids are consecutive,
    which keeps them in Spark's fast aggregation hash map.
    """
    slot = F.shiftrightunsigned("token", 64 - slot_bits)
    lanes = range(2**_LANE_BITS)
    row_bits = slot_bits - _LANE_BITS
    tokens = lines.select(F.explode("hashes").alias("token")).select(
        F.shiftright(slot, _LANE_BITS).alias("id"),
        F.shiftright(slot.bitwiseAND(lanes[-1]), 1).alias("pair"),
        (1 + slot.bitwiseAND(1) * _MAX_COUNT).alias("unit"),
    )
    sums = (
        F.sum(F.when(F.col("pair") == lane // 2, F.col("unit")).otherwise(0))
        for lane in lanes[::2]
    )
    packed_counts = tokens.groupBy("id").agg(F.array(*sums).alias("sums"))

    def build_mask(lane: int) -> Column:
        count = F.shiftright(F.col("sums")[lane // 2], lane % 2 * 32).bitwiseAND(
            _MAX_COUNT
        )
        frequency_class = F.floor(2 * F.log2(F.coalesce(count, F.lit(0)) + 1))
        return F.shiftleft(
            frequency_class.bitwiseXOR(F.shiftright("id", row_bits - _CLASS_BITS)),
            64 - _CLASS_BITS,
        )

    dense_counts = lines.sparkSession.range(2**row_bits).join(
        packed_counts.hint("merge"), "id", "left"
    )
    row_masks = F.struct("id", F.array(*map(build_mask, lanes)).alias("masks"))
    return dense_counts.agg(
        F.flatten(F.sort_array(F.collect_list(row_masks))["masks"]).alias("masks")
    )
