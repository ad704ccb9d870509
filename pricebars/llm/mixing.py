"""Mix sources according to target weights, in fixed-length blocks of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. For each
output shard, a multinomial draw determines how many slots each source fills. A source's slots are
indexed across all shards, mapped to its blocks by a pseudorandom permutation (a new one per epoch),
and joined to the blocks on that index. Blocks are therefore sampled without replacement within an
epoch. Draws beyond a source's target are discarded and a final shard covers any shortfall, so every
source meets its target word count exactly.

The plan is computed from word counts alone; texts are only shuffled when the output is requested.
Everything here is Spark SQL; no Python runs on the executors.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pricebars.functions.names import column
from pricebars.llm.rows import pack_rows, row_digest, unpack_rows
from pricebars.operators.joins import salted_join
from pricebars.operators.search import with_upper_bound_index
from pricebars.sources.scratch import materialize

# A config has one weight per source. This limits the per-source data collected and broadcast.
MAX_SOURCES = 100_000

_SHUFFLE_ROUNDS = 48
_ROWS_PER_STEP = 1024
_SOURCES_SCHEMA = (
    "source string, number int, source_size bigint, target double, quota bigint"
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a dataset mix.

    The word budget is ``share`` times the corpus word count, split across sources by ``weights``.
    Sources without a weight are excluded, and the key ``None`` refers to the null source. Each
    target is capped at ``max_epochs`` times the source's size; the excess is redistributed to the
    other sources by weight.
    """

    weights: Mapping[str | None, float]
    share: float = 1
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not all(
            0 <= value < math.inf for value in [self.share, *self.weights.values()]
        ):
            raise ValueError(
                "the share and the weights must be finite and not negative"
            )
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError(
                "max_epochs, block_words and shard_blocks must be at least 1"
            )

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Return the target word count for each source, given the source sizes in words."""
        weights = {
            name: Fraction(self.weights[name])
            for name in sizes
            if self.weights.get(name)
        }
        words_left = Fraction(self.share) * sum(sizes.values())
        weight_left = sum(weights.values())
        targets = dict.fromkeys(sizes, Fraction(0))
        # Allocate in the order sources hit the epoch cap, so their excess goes to the rest.
        for name in sorted(weights, key=lambda name: sizes[name] / weights[name]):
            allocation = words_left * weights[name] / weight_left
            targets[name] = min(allocation, Fraction(self.max_epochs * sizes[name]))
            words_left = words_left - targets[name]
            weight_left = weight_left - weights[name]
        return targets


class DatasetMix:
    """A sampling plan for ``docs``. The same rows and config produce the same mix on any cluster.

    Words are delimited by ASCII whitespace. A null text has no words, a null source is treated as
    its own source, and the id may be null. Every row is a separate document, including duplicates.
    Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: MixConfig,
        *,
        doc_id: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ):
        other_cols = (column(name) for name in docs.columns if name != text)
        self._rows = pack_rows(
            docs,
            identity=row_digest(column(text), *other_cols),
            id=column(doc_id),
            source=column(source).cast("string"),
            size=coalesce(regexp_count(column(text), lit(r"\S+")), lit(0)).cast(
                "bigint"
            ),
            lot=xxhash64(lit(config.seed), column(doc_id), column(text)),
        )
        self._doc_id = doc_id
        self._text = text
        self._length = config.block_words

        row_counts = self._rows.groupBy(
            "identity", "id", "source", "size", "lot"
        ).count()
        doc_sizes = materialize(
            _replicate_rows(row_counts, ["identity"], "count", "copy"), "mix-sizes"
        )
        totals = _collect_by_source(
            doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*"))
        )
        targets = config.targets({name: size for name, size, _ in totals})
        sources = [
            (name, source_index, size, float(targets[name]), round(targets[name]))
            for source_index, (name, size, _) in enumerate(totals)
        ]
        self._sources = broadcast(
            _create_local_dataframe(docs, sources, _SOURCES_SCHEMA)
        )
        num_docs = sum(count for _, _, count in totals)
        self._laid_out = materialize(
            _assign_word_offsets(doc_sizes, self._sources, num_docs), "mix-layout"
        )
        block_counts = [
            _count_sampled_blocks(quota, size, self._length)
            for _, _, size, _, quota in sources
        ]
        self._draws = materialize(
            _sample_blocks(self._sources, block_counts, config), "mix-draws"
        )

    def report(self) -> DataFrame:
        """Return each document's id, ``size``, ``source_size``, ``target`` and words ``taken``."""
        sampled_counts = (
            self._pieces()
            .groupBy("identity", "copy")
            .agg(F.sum("length").alias("taken"))
        )
        return (
            self._laid_out.join(sampled_counts, ["identity", "copy"], "left")
            .join(self._sources, "number")
            .select(
                col("id").alias(self._doc_id),
                "size",
                "source_size",
                "target",
                coalesce("taken", lit(0)).alias("taken"),
                "source",
            )
        )

    def blocks(self) -> DataFrame:
        """Return the ``source``, ``epoch``, ``block`` and ``words`` per ``shard`` and ``slot``.

        Only the last block of an epoch and the last block sampled from a source can be partial.
        """
        selected = struct(
            "shard", "slot", "number", "epoch", "block", "start", "first", "length"
        )
        selected = (
            self._pieces()
            .groupBy("identity", "copy")
            .agg(collect_list(selected).alias("all"))
        )
        pieces = transform(
            "all", lambda piece: piece.withField("words", _slice_words(piece))
        )
        ordered_words = sort_array(collect_list(struct("start", "words"))).words
        return (
            self._with_words(selected, r"\S+", lit(True))
            .select(inline(pieces))
            .groupBy("shard", "slot", "number", "epoch", "block")
            .agg(flatten(ordered_words).alias("words"))
            .join(self._sources, "number")
            .select("shard", "slot", "source", "epoch", "block", "words")
        )

    def documents(self) -> DataFrame:
        """Return the mix as rows of ``docs``, one per document and epoch in which it is sampled.

        Full epochs leave the text unchanged. In a source's final, partial epoch, each text keeps
        only the words that fall in the sampled blocks.
        """
        spans = sort_array(collect_list(struct("first", "length"))).alias("spans")
        is_partial = (F.sum("length") < F.max("size")).alias("is_cut")
        selected = (
            self._pieces().groupBy("identity", "copy", "epoch").agg(spans, is_partial)
        )
        partial_text = array_join(flatten(transform("spans", _slice_words)), "")
        text = when(col("is_cut"), partial_text).otherwise(
            col("row").getField(self._text)
        )
        return unpack_rows(
            self._with_words(selected, r"\S+\s*", col("is_cut")), {self._text: text}
        )

    def _pieces(self) -> DataFrame:
        """Return the word span (``first``, ``length``) of each document in each sampled block."""
        start = col("start")
        end = col("start") + col("size")
        blocks = sequence(_div(start, self._length), _div(end - 1, self._length))
        block_start = col("block") * self._length
        span_start = greatest(start, block_start)
        span_end = least(end, block_start + col("length"))
        return (
            self._laid_out.filter(col("size") > 0)
            .withColumn("block", explode(blocks))
            .join(self._draws, ["number", "block"])
            .withColumns({"first": span_start - start, "length": span_end - span_start})
            .filter(col("length") > 0)
        )

    def _with_words(
        self, wanted: DataFrame, pattern: str, should_split: Column
    ) -> DataFrame:
        unique_docs = self._rows.select("identity", "row").dropDuplicates(["identity"])
        wanted = materialize(wanted, "mix-pieces")
        joined = salted_join(wanted, unique_docs, ["identity"], "inner", ["copy"])
        words = regexp_extract_all(col("row").getField(self._text), lit(pattern), 0)
        # Wrap the split in explode so Spark evaluates it once per row instead of once per span.
        return joined.withColumn("words", explode(array(when(should_split, words))))


def list_sources(docs: DataFrame, source: str = "source") -> list[str | None]:
    """Return the distinct sources sorted by code point, with null last."""
    names = docs.select(column(source).cast("string")).distinct()
    return [name for name, in _collect_by_source(names)]


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``range(size)`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up all
    positions and swaps some pairs, so it works for any size and needs no lookup table or sort.
    """

    def apply_round(position: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - position, size)
        should_swap = xxhash64(key, round_num, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("bigint"), apply_round)


def _assign_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, num_docs: int
) -> DataFrame:
    """Assign each document its source index (``number``) and word offset within it (``start``)."""
    source_lookup = sources.select(col("source").alias("name"), "number")
    joined = doc_sizes.join(source_lookup, col("source").eqNullSafe(col("name")))
    hashed = joined.withColumn("lot", xxhash64("lot", "copy"))
    bucket = shiftright("lot", 63 - num_docs.bit_length() // 2)
    offsets = _with_start_offset(hashed, bucket, ["lot", "identity", "copy"], "size")
    return offsets.select("identity", "copy", "id", "number", "size", "start")


def _sample_blocks(
    sources: DataFrame, block_counts: list[int], config: MixConfig
) -> DataFrame:
    """Assign a source ``number``, ``epoch``, ``block`` and ``length`` to each shard and slot."""
    shard_window = Window.partitionBy("shard")
    counts = _count_slots_per_shard(sources, block_counts, config).withColumns(
        {
            "offset": F.sum("count").over(shard_window.orderBy("number"))
            - col("count"),
            "slots": F.sum("count").over(shard_window),
        }
    )
    slots = _replicate_rows(counts, ["shard", "number"], "count", "step").join(
        sources, "number"
    )

    size = col("source_size")
    block_words = config.block_words
    seed = lit(config.seed)
    draw_index = col("start") + col("step")
    epoch_blocks = _div(size + block_words - 1, block_words)
    epoch = _div(draw_index, epoch_blocks)
    index = draw_index % epoch_blocks
    full_blocks = _div(size, block_words)
    # Keep the partial block last, so the word count before any draw is known without a scan.
    permuted = permute_index(index, full_blocks, xxhash64(seed, "number", epoch))
    words_left = least(size, col("quota") - epoch * size) - index * block_words
    slot = permute_index(
        col("offset") + col("step"), col("slots"), xxhash64(seed, "shard")
    )
    return slots.select(
        "shard",
        slot.alias("slot"),
        "number",
        epoch.alias("epoch"),
        when(index < full_blocks, permuted).otherwise(index).alias("block"),
        least(words_left, lit(block_words)).alias("length"),
    )


def _count_slots_per_shard(
    sources: DataFrame, block_counts: list[int], config: MixConfig
) -> DataFrame:
    """Count the slots each source fills in each ``shard`` and in all preceding shards."""
    total = sum(block_counts)
    upper_bounds = _literal_array(list(accumulate(block_counts)))
    random_value = pmod(xxhash64(lit(config.seed), "id"), lit(max(total, 1)))
    slots = sources.sparkSession.range(total).select(
        _div(col("id"), config.shard_blocks).alias("shard"),
        random_value.alias("ticket"),
    )
    draws = with_upper_bound_index(
        slots, "number", upper_bounds, col("ticket"), len(block_counts)
    )

    block_quota = _literal_array(block_counts)[col("number")]
    final_shard = sources.select(
        lit(-(-total // config.shard_blocks)), "number", block_quota
    )
    counts = draws.groupBy("shard", "number").count().union(final_shard)
    counts = _with_start_offset(
        counts, _div(col("shard"), _ROWS_PER_STEP), ["shard"], "count"
    )
    capped_count = least("count", block_quota - col("start")).alias("count")
    return counts.select("shard", "number", "start", capped_count).filter(
        col("count") > 0
    )


def _with_start_offset(
    df: DataFrame, bucket: Column, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``start``, the exclusive cumulative sum of ``value_col`` within each source.

    The sum is computed per bucket so that no single task processes an entire source. ``bucket``
    must be non-decreasing in ``order_by`` order.
    """
    df = df.withColumn("section", bucket)
    keys = ["number", "section"]
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias("total"))
    running_total = F.sum("total").over(Window.partitionBy("number").orderBy("section"))
    bucket_offsets = totals.select(*keys, (running_total - col("total")).alias("base"))
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("base") + F.sum(value_col).over(window) - col(value_col)
    return df.join(bucket_offsets, keys).withColumn("start", start)


def _replicate_rows(
    df: DataFrame, keys: Sequence[str], count_col: str, index_col: str
) -> DataFrame:
    """Repeat each row ``count_col`` times, indexed from 0. Large counts are spread across tasks."""
    last_index = col(count_col) - 1
    chunk_start = col(index_col)
    # Set the partition count explicitly, or Spark would size tasks by the small pre-explode input.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn(
            index_col, explode(sequence(lit(0), last_index, lit(_ROWS_PER_STEP)))
        )
        .repartition(num_partitions, *keys, index_col)
        .withColumn(
            index_col,
            explode(
                sequence(
                    chunk_start, least(chunk_start + _ROWS_PER_STEP - 1, last_index)
                )
            ),
        )
        .drop(count_col)
    )


def _collect_by_source(df: DataFrame) -> list[tuple]:
    rows = df.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))


def _create_local_dataframe(
    reference_df: DataFrame, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it is inlined in the plan with no Python worker."""
    names = [field.split()[0] for field in schema.split(",")]
    columns = {name: [row[index] for row in rows] for index, name in enumerate(names)}
    return reference_df.sparkSession.createDataFrame(pa.table(columns), schema)


def _count_sampled_blocks(quota: int, size: int, block_words: int) -> int:
    epochs, remainder = divmod(quota, max(size, 1))
    return epochs * -(-size // block_words) + -(-remainder // block_words)


def _slice_words(piece: Column) -> Column:
    return F.slice(
        "words", (piece["first"] + 1).cast("int"), piece["length"].cast("int")
    )


def _literal_array(values: list[int]) -> Column:
    return expr(f"CAST(array({', '.join(map(str, values))}) AS array<bigint>)")


def _div(value: Column, divisor: Column | int) -> Column:
    return call_function("div", value, lit(divisor))
