"""Near-duplicate line removal using an exact set-similarity join, implemented with DataFrame operations only.

Each line is treated as a set of words. A line is removed if its Jaccard similarity with any earlier line in the corpus
(ordered by document id and line number) meets the threshold, even if that earlier line is also removed. The join
follows PPJoin (Xiao et al., 2008):

1. Deduplicate identical lines, keeping the first occurrence, so exact duplicates never generate candidate pairs.
2. Count word frequencies over all distinct lines and sort each line's words by ascending frequency.
3. Self-join on prefix words, since similar lines must share at least one. Prune the pairs with the length filter, the
   positional filter and a bitmap filter (Sandes et al., 2020). None of these produces false negatives.
4. Verify the remaining pairs against their actual words. One match is enough to remove a line, so candidates are
   checked in waves of increasing size, which resolves large near-duplicate clusters without comparing all pairs.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftgate.llm.corpus import (
    WHITE_SPACE,
    column,
    normalize_inline_whitespace,
    store,
    temp_column_name,
)
from siftgate.operators.frames import (
    broadcast_if_small,
    join_many_to_one,
    prefilter_by_keys,
    hint_sort_merge,
    repartition_if_needed,
    union_all,
)
from siftgate.session import scoped_settings

THRESHOLD = 0.8
RARITY_BITS = 22

_WAVE_GROWTH = 16
_SIZE_CLASS_GROWTH = 1.5
_SHORT_LINE_LIMIT = 96
# Spark interprets lambdas but compiles plain expressions, so expressions are unrolled for this many words per line.
_INLINE_LIMIT = 64
_POSITION_COLUMNS = ("doc_id", "variant", "line_no")
# Intermediate results are mostly hashes, so Parquet would build a dictionary only to fall back to plain encoding.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}
# Each task sees several times more words than the default 2**16 capacity of Spark's fast aggregation hash map.
_LARGE_HASH_MAP_SETTINGS = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19"}


def dedup_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    rarity_bits: int = RARITY_BITS,
    removed_col: str = "n_lines_removed",
) -> DataFrame:
    """Return all rows with near-duplicate lines removed from the text and the removed line count in `removed_col`.

    Lines are split on line feeds; words are split on ASCII whitespace and compared verbatim. Blank lines are always
    kept, so null and empty texts are unchanged. Rows with a null id cannot be ordered, so they are also unchanged and
    do not affect other rows. Duplicate rows are treated as one document and get the same result; different texts with
    the same id are ordered by hash. Other columns are preserved, but an existing `removed_col` is overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if not 0 <= rarity_bits <= 24:
        raise ValueError(
            "rarity_bits must be at most 24, since every task holds 2**rarity_bits word counts"
        )
    jaccard = _JaccardBounds(
        *Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
    )
    doc_id = column(id_col).cast("long")
    text = column(text_col).cast("string")
    texts = docs.select(
        doc_id.alias("doc_id"), F.hash(text).alias("variant"), text.alias("text")
    )
    texts = repartition_if_needed(texts, "doc_id").filter(
        "doc_id IS NOT NULL AND text IS NOT NULL"
    )

    unique_lines = _distinct_lines(texts)
    # Count and sort the words in one query so both steps reuse the same shuffle and each line is split only once.
    sets = _build_set_signatures(
        unique_lines,
        *_build_rarity_table(unique_lines, docs.count(), rarity_bits),
        jaccard,
    )
    with scoped_settings(docs.sparkSession, _NO_DICTIONARY_ENCODING):
        with scoped_settings(docs.sparkSession, _LARGE_HASH_MAP_SETTINGS):
            sets = store(sets, "line-sets")
        duplicate_ids = _find_duplicate_sets(sets, texts, jaccard)
    retained = sets.join(broadcast_if_small(duplicate_ids), "set_id", "left_anti")
    retained = (
        retained.repartition("doc_id", "variant")
        .groupBy("doc_id", "variant")
        .agg(F.collect_list("line_no"))
    )

    temp_cols = [
        temp_column_name(purpose)
        for purpose in ("id", "variant", "kept", "lines", "text", "count")
    ]
    retained_id, retained_variant, line_nos, lines, new_text, n_removed = temp_cols
    join_condition = (doc_id == F.greatest(retained_id, retained_id)) & (
        F.hash(text) == F.col(retained_variant)
    )
    df = docs.join(
        hint_sort_merge(retained.toDF(retained_id, retained_variant, line_nos)),
        join_condition,
        "left",
    )
    df = df.withColumn(lines, F.split(text, "\n"))
    exempt = F.transform(
        lines, lambda line, line_no: F.when(doc_id.isNull() | _is_blank(line), line_no)
    )
    df = df.withColumn(
        line_nos,
        F.sort_array(
            F.concat(F.coalesce(line_nos, F.array()), F.array_compact(exempt))
        ),
    )
    deduped_text = F.array_join(
        F.transform(line_nos, lambda line_no: F.get(lines, line_no)), "\n"
    )
    removed_count = F.coalesce(
        F.array_size(lines) - F.array_size(line_nos), F.lit(0)
    ).cast("long")
    # The generator stops predicate pushdown from inlining these expressions into the caller's filters.
    df = df.select(
        "*", F.stack(F.lit(1), deduped_text, removed_count).alias(new_text, n_removed)
    )
    return df.withColumns(
        {text_col: F.col(new_text), removed_col: F.col(n_removed)}
    ).drop(*temp_cols)


@dataclass(frozen=True)
class _JaccardBounds:
    """SQL bounds for a Jaccard threshold of `shared / total`, using integer arithmetic so that ties are exact."""

    shared: int
    total: int

    def prefix_length(self, size: str) -> str:
        return f"CAST({size} - ({size} * {self.shared}L + {self.total - 1}) DIV {self.total} + 1 AS INT)"

    def is_reached(self, overlap: str, size: str, other_size: str) -> str:
        return f"{overlap} * {self.shared + self.total}L >= ({size} + {other_size}) * {self.shared}L"

    def largest_partner(self, size: str, rank: str) -> str:
        """Return the positional filter bound: the maximum size of a match whose first shared word is at `rank`.

        At rank 0 this is equivalent to the length filter.
        """
        return f"(({size} - {rank}) * {self.shared + self.total}L) DIV {self.shared} - {size}"

    def may_differ_in(self, distance: str, size: str, other_size: str) -> str:
        return f"({distance}) * {self.shared + self.total}L <= ({size} + {other_size}) * {self.total - self.shared}L"

    def may_be_reached(self) -> str:
        """Return the join condition for two postings that could be the first shared word of a matching pair."""
        # Each word unique to one side flips one bit, so the bitmaps' Hamming distance is a lower bound for the sets'.
        # Long lines have a second bitmap over half their words, which splits the first in two for a tighter bound.
        half_xor = "coalesce(a.half_bits ^ b.half_bits, 0L)"
        hamming_distance = (
            f"bit_count(a.bits ^ b.bits ^ {half_xor}) + bit_count({half_xor})"
        )
        bitmap_filter = self.may_differ_in(hamming_distance, "a.size", "b.size")
        return f"a.token = b.token AND a.size <= b.largest AND b.size <= a.largest AND {bitmap_filter}"


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(WHITE_SPACE)) == ""


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return the first position of each distinct non-blank line and the `hashes` of its distinct words."""
    exploded = F.posexplode_outer(
        F.split(normalize_inline_whitespace(F.col("text")), "\n")
    ).alias("line_no", "line")
    lines = texts.select("doc_id", "variant", exploded).filter("trim(line) <> ''")
    tokenized = lines.selectExpr(
        *_POSITION_COLUMNS,
        "xxhash64(line) AS digest",
        "xxhash64(1, line) AS second_digest",
        "array_except(split(line, ' '), array('')) AS words",
    )
    hashed = tokenized.selectExpr(
        "* EXCEPT (words)", "transform(words, word -> hash(word)) AS hashes"
    )
    # Spark applies the window group limit before the shuffle, so a frequent line shuffles only one row per task.
    row_num = F.row_number().over(
        Window.partitionBy("digest", "second_digest").orderBy(*_POSITION_COLUMNS)
    )
    return (
        hashed.withColumn("copy", row_num)
        .filter("copy = 1")
        .select(*_POSITION_COLUMNS, "hashes")
    )


def _build_rarity_table(
    lines: DataFrame, n_docs: int, max_bits: int
) -> tuple[DataFrame, int]:
    """Return a single-row table with an array of word frequency grades per hash bucket, and the array's index mask.

    Each grade occupies the top four bits of an integer. Hash collisions only overestimate frequencies, and word order
    does not affect which lines match. The bucket count grows with the corpus, up to `2**max_bits`.
    """
    mask = 2 ** min(max_bits, max(n_docs.bit_length(), 16)) - 1
    counts = (
        lines.selectExpr("explode_outer(hashes) AS word")
        .groupBy(F.expr(f"word & {mask} AS id"))
        .count()
    )
    # Add empty buckets after aggregating, since an earlier union would make Spark copy a row for every word.
    buckets = counts.union(
        lines.sparkSession.range(mask + 1).withColumn("count", F.lit(1))
    )
    grades = buckets.groupBy("id").agg(
        F.expr("least(floor(log2(sum(count))), 15) AS grade")
    )
    entries = "sort_array(collect_list(id * 16 + grade))"
    table = grades.selectExpr(
        f"transform({entries}, entry -> shiftleft(CAST(entry % 16 - 8 AS INT), 28)) AS grades"
    )
    return table, mask


def _build_set_signatures(
    lines: DataFrame, rarity_table: DataFrame, mask: int, jaccard: _JaccardBounds
) -> DataFrame:
    """Return each distinct line's position, size, prefix and bitmaps, with a generated `set_id`."""
    sort_keys = f"transform(hashes, h -> coalesce(grades[h & {mask}] | (h >>> 4), 0))"
    half_bits = "aggregate(hashes, 0L, (bits, h) -> bits ^ (((h >> 6) & 1L) << h))"
    signatures = lines.withColumn("grades", rarity_table.scalar()).selectExpr(
        *_POSITION_COLUMNS,
        "size(hashes) AS size",
        "aggregate(hashes, 0L, (bits, h) -> bits ^ (1L << h)) AS bits",
        f"IF(size(hashes) > {_SHORT_LINE_LIMIT}, {half_bits}, NULL) AS half_bits",
        f"slice(sort_array({sort_keys}), 1, {jaccard.prefix_length('size(hashes)')}) AS prefix",
    )
    return signatures.withColumn("set_id", F.monotonically_increasing_id())


def _build_postings(sets: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Return one posting per prefix word and size class, hashed together into the join key `token`.

    Two sets join in the larger set's size class, so most pairs that would fail the length filter are never generated.
    """
    words = sets.select("*", F.posexplode("prefix").alias("rank", "word"))
    words = words.withColumn("largest", F.expr(jaccard.largest_partner("size", "rank")))
    lower, upper = (
        f"int(ln({size}) / ln({_SIZE_CLASS_GROWTH}))"
        for size in ("size", "greatest(size, largest)")
    )
    postings = words.withColumn(
        "class", F.expr(f"explode_outer(sequence({lower}, {upper}))")
    )
    return postings.selectExpr(
        "set_id", "size", "largest", "bits", "half_bits", "hash(word, class) AS token"
    )


def _find_duplicate_sets(
    sets: DataFrame, texts: DataFrame, jaccard: _JaccardBounds
) -> DataFrame:
    """Return the `set_id` of every set that is a near-duplicate of an earlier set."""
    postings = _build_postings(sets, jaccard)
    is_candidate_pair = F.expr(f"{jaccard.may_be_reached()} AND a.set_id <> b.set_id")
    index = postings.alias("a").join(
        hint_sort_merge(postings).alias("b"), is_candidate_pair, "left_semi"
    )
    index = store(index, "line-postings")
    candidate_ids = broadcast_if_small(
        store(index.select("set_id").distinct(), "candidate-sets")
    )
    lines = store(
        _fetch_lines(sets.join(candidate_ids, "set_id"), texts), "candidate-lines"
    )
    # Re-key the sets by an ordinal that increases with position, which is cheaper to compare and aggregate.
    ordinals = (
        lines.select("set_id", "place")
        .orderBy("place")
        .select("set_id", F.monotonically_increasing_id())
    )
    ordinals = broadcast_if_small(
        store(ordinals.toDF("set_id", "number"), "line-numbers")
    )
    lines = lines.join(ordinals, "set_id").select("number", "size", "line")
    index = store(
        _with_waves(index.join(ordinals, "set_id").drop("set_id"), jaccard),
        "line-waves",
    )

    pending = index.filter("number > earliest")
    pairs = pending.filter("near_earliest")
    matches = [
        _verify_pairs(
            pairs.selectExpr("number AS later", "earliest AS earlier"), lines, jaccard
        )
    ]
    for wave in count(1):
        # In a posting list of length two, the only candidate is the earliest entry, which was already checked.
        pending = pending.filter(
            f"listed > 2 AND listed >= {_WAVE_GROWTH ** (wave - 1)}"
        )
        pending = store(
            pending.join(broadcast_if_small(matches[-1]), "number", "left_anti"),
            "unsettled-postings",
        )
        if pending.isEmpty():
            return union_all(matches).join(ordinals, "number").select("set_id")
        candidates = hint_sort_merge(index.filter(F.col("wave") == wave)).alias("b")
        pairs = pending.alias("a").join(
            candidates, F.expr(f"b.number < a.number AND {jaccard.may_be_reached()}")
        )
        matches.append(
            _verify_pairs(
                pairs.selectExpr("a.number AS later", "b.number AS earlier"),
                lines,
                jaccard,
            )
        )


def _fetch_lines(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each set's `size`, position (`place`) and whitespace-normalized `line`."""
    doc_sets = positions.groupBy("doc_id", "variant").agg(
        F.expr("collect_list(struct(set_id, size, line_no)) AS sets")
    )
    doc_sets = store(doc_sets, "line-places")
    joined = prefilter_by_keys(texts, doc_sets.select("doc_id").distinct()).join(
        hint_sort_merge(doc_sets), list(_POSITION_COLUMNS[:2])
    )
    row_num = F.row_number().over(
        Window.partitionBy("doc_id", "variant").orderBy("doc_id")
    )
    line_lookup = "inline(transform(sets, s -> struct(s.set_id, s.size, s.line_no, lines[s.line_no] AS line)))"
    return (
        joined.withColumn("copy", row_num)
        .filter("copy = 1")
        .selectExpr(
            "doc_id", "variant", "sets", "stack(1, split(text, '\\n')) AS lines"
        )
        .selectExpr("doc_id", "variant", line_lookup)
        .select(
            "set_id",
            "size",
            F.struct(*_POSITION_COLUMNS).alias("place"),
            normalize_inline_whitespace(F.col("line")).alias("line"),
        )
    )


def _with_waves(postings: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Add each posting's verification `wave`, plus the length (`listed`) and `earliest` entry of its posting list.

    A posting is first compared with the earliest entry if the pair passes the bitmap filter (`near_earliest`). The
    other entries are assigned pseudo-randomly to waves of increasing size.
    """
    aggs = [F.min("number").alias("earliest"), F.count("*").alias("listed")]
    aggs += [
        F.min_by(name, "number").alias(f"earliest_{name}") for name in ("size", "bits")
    ]
    list_stats = postings.groupBy(F.col("token").alias("list")).agg(*aggs)
    random_rank = "floor(pmod(xxhash64(number), 1048576) / 1048576 * listed) + 0.5"
    wave = f"IF(number = earliest, 0, greatest(ceil(log({_WAVE_GROWTH}, {random_rank})), 1))"
    is_near = jaccard.may_differ_in(
        "bit_count(bits ^ earliest_bits)", "size", "earliest_size"
    )
    joined = join_many_to_one(
        postings, hint_sort_merge(list_stats), "token", "list", "inner"
    )
    return joined.selectExpr(
        *postings.columns,
        "earliest",
        "listed",
        f"{wave} AS wave",
        f"{is_near} AS near_earliest",
    )


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, jaccard: _JaccardBounds
) -> DataFrame:
    """Return the `number` of the later set in each pair whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.distinct()
    for side in ("earlier", "later"):
        pairs = pairs.join(
            hint_sort_merge(lines.toDF(side, f"{side}_size", f"{side}_line")), side
        )
    overlap = "array_intersect(split(earlier_line, ' '), split(later_line, ' '))"
    overlaps = pairs.selectExpr(
        "later AS number",
        "earlier_size",
        "later_size",
        f"stack(1, {overlap}) AS shared",
    )
    is_similar = jaccard.is_reached(
        "(size(shared) - int(array_contains(shared, '')))", "earlier_size", "later_size"
    )
    return store(
        overlaps.filter(is_similar).select("number").distinct(), "line-matches"
    )
