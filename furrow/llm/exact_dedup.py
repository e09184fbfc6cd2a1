"""Exact deduplication using an extendible hash index (Fagin et al., 1979) in a shared folder.

The index has three tables:

- `directory`: one slot per key prefix, each pointing to a bucket. The directory doubles while any
  bucket holds too many keys, and only the overflowing buckets split.
- `postings`: one entry per input row, written by the task that handles its bucket. Rows with the
  same key are sorted bytewise, and each distinct text becomes one link in the collision chain.
- `chains`: one row per link, with the size of its duplicate group and the row to keep.

Hash keys only locate candidates; equality is decided by comparing bytes. Texts are shuffled once.
A bucket skewed by many duplicates is salted into sub-partitions, called lanes, whose chains are
then merged by comparing one text per link. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lag,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from furrow.llm.corpus import content_hash, to_keyed_rows
from furrow.session import materialise, new_work_folder

KEY_BITS = 62
# The directory is broadcast, so cap it at about a million slots. Beyond that, buckets grow instead.
MAX_DEPTH = 20

_LINK_COLUMNS = ["key", "lane", "link"]


def fold_ascii_case(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


@dataclass(frozen=True)
class IndexSettings:
    """Texts match if `normalise` returns the same bytes. Other settings do not affect results."""

    normalise: Callable[[Column], Column] = fold_ascii_case
    hash_of: Callable[[Column], Column] = xxhash64
    bucket_keys: int = 256
    lane_copies: int = 256

    def content(self, column: str) -> Column:
        """Return the normalised text used for comparison."""
        return self.normalise(coalesce(col(column).cast("string"), lit("")))

    def key(self, column: str) -> Column:
        """Return the `KEY_BITS`-bit hash key of the normalised text."""
        return shiftrightunsigned(
            self.hash_of(self.content(column)).cast("long"), 64 - KEY_BITS
        )


@dataclass(frozen=True)
class HashIndex:
    """Hash index for one document table, stored under `folder` and built with `settings`.

    Null text is treated as empty. Among duplicates, the row with the largest `doc_id` is kept.
    Null ids rank last, and exactly one row is kept on a tie, such as between identical rows.
    All columns are preserved, whatever their names. Empty input produces an empty index.
    """

    spark: SparkSession
    folder: str
    settings: IndexSettings = IndexSettings()

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        settings: IndexSettings = IndexSettings(),
    ) -> HashIndex:
        """Index `docs` in an unused `folder`, by default created in the session's shared folder."""
        index = cls(
            docs.sparkSession, folder or new_work_folder(docs.sparkSession), settings
        )
        depth, directory = _build_directory(
            docs.select(settings.key("text").alias("key")), settings
        )
        index._store("directory", directory)
        index._store(
            "postings", _build_postings(docs, index.table("directory"), depth, settings)
        )
        index._store("chains", _merge_lanes(index.table("postings")))
        return index

    def table(self, name: str) -> DataFrame:
        """Read the named index table."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def groups(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and content `digest` per indexed row."""
        return self._looked_up().select(
            "doc_id", "keep_id", "group_size", "kept", "digest"
        )

    def kept_rows(self) -> DataFrame:
        """Return the deduplicated rows with their original columns and values.

        Unsalted buckets are already deduplicated, so only salted buckets need a join to `chains`.
        """
        link_heads = self.table("postings").where("heads_link")
        is_unsalted = col("shared_content").isNull()
        group_heads = self.table("chains").where("heads_group")
        salted_heads = link_heads.where(~is_unsalted).join(
            group_heads, _LINK_COLUMNS, "left_semi"
        )
        return (
            link_heads.where(is_unsalted)
            .select("row")
            .union(salted_heads.select("row"))
            .select("row.*")
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up each row of `docs`, returning `doc_id` and its match's `keep_id` and `group_size`.

        `group_size` is 0 for texts not in the index. Only chains for the queried keys are shuffled.
        """
        key = self.settings.key
        content = self.settings.content
        probes = docs.select(
            "doc_id", key("text").alias("key"), content("text").alias("content")
        )
        keys = materialise(probes.select("key").distinct())
        chains = self._looked_up().where("kept").join(keys, "key", "left_semi")
        indexed = chains.select(
            "key", content("row.text").alias("content"), "keep_id", "group_size"
        )
        joined = probes.join(indexed, ["key", "content"], "left")
        return joined.select(
            "doc_id", "keep_id", zeroifnull("group_size").alias("group_size")
        )

    def _looked_up(self) -> DataFrame:
        joined = self.table("postings").join(self.table("chains"), _LINK_COLUMNS)
        return joined.withColumn("kept", col("heads_link") & col("heads_group"))

    def _store(self, name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.folder}/{name}", compression="zstd")


def _key_prefix(key_column: str, depth: Column) -> Column:
    return call_function("shiftright", col(key_column), lit(KEY_BITS) - depth)


def _build_directory(keys: DataFrame, settings: IndexSettings) -> tuple[int, DataFrame]:
    """Return the global depth and, per `slot`, its bucket's first key, `local_depth` and `lanes`."""
    overflowing = materialise(_find_overflowing_prefixes(keys, settings))
    to_split = overflowing.where(
        (col("keys") > settings.bucket_keys) & (col("depth") < MAX_DEPTH)
    )
    global_depth = to_split.agg(F.max("depth") + 1).first()[0] or 0

    directory = keys.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("slot"), lit(0).alias("local_depth")
    )
    for depth in range(global_depth):
        splits = to_split.where(col("depth") == depth).select("prefix")
        directory = directory.join(
            broadcast(splits), col("slot") == col("prefix"), "left"
        )
        directory = directory.select(
            explode(array(col("slot") * 2, col("slot") * 2 + 1)).alias("slot"),
            (col("local_depth") + col("prefix").isNotNull().cast("int")).alias(
                "local_depth"
            ),
        )

    slots = directory.withColumn(
        "first_key", shiftleft("slot", KEY_BITS - global_depth)
    )
    slots = slots.withColumns(
        {
            "depth": col("local_depth"),
            "prefix": _key_prefix("first_key", col("local_depth")),
        }
    )
    # Cap the lane count near sqrt(duplicates) to balance per-lane work against the final merge.
    num_duplicates = coalesce("copies", lit(0))
    num_lanes = (
        floor(least(num_duplicates / settings.lane_copies, sqrt(num_duplicates))) + 1
    )
    return global_depth, slots.join(overflowing, ["depth", "prefix"], "left").select(
        "slot",
        call_function("shiftleft", col("prefix"), KEY_BITS - col("depth")).alias(
            "bucket"
        ),
        "local_depth",
        num_lanes.alias("lanes"),
    )


def _find_overflowing_prefixes(keys: DataFrame, settings: IndexSettings) -> DataFrame:
    """Find key prefixes, at every depth, with too many keys for a bucket or duplicates for a lane."""
    suffix_bits = KEY_BITS - MAX_DEPTH
    leaf_counts = (
        keys.groupBy("key")
        .count()
        .groupBy(
            shiftleft(shiftright("key", suffix_bits), suffix_bits).alias("first_key")
        )
        .agg(count("*").alias("keys"), F.sum(col("count") - 1).alias("copies"))
    )
    return (
        leaf_counts.withColumn("depth", explode(sequence(lit(0), lit(MAX_DEPTH))))
        .groupBy("depth", _key_prefix("first_key", col("depth")).alias("prefix"))
        .agg(F.sum("keys").alias("keys"), F.sum("copies").alias("copies"))
        .where(
            (col("keys") > settings.bucket_keys)
            | (col("copies") >= settings.lane_copies)
        )
    )


def _build_postings(
    docs: DataFrame, directory: DataFrame, global_depth: int, settings: IndexSettings
) -> DataFrame:
    """Partition by bucket and lane, then build collision chains, storing one full row per link."""
    salted = (
        to_keyed_rows(docs, settings.key("text"))
        .withColumn("slot", _key_prefix("key", lit(global_depth)))
        .join(broadcast(directory), "slot", "left")
        .withColumn("doc_id", col("row.doc_id").cast("long"))
        .withColumn(
            "lane", pmod(xxhash64("doc_id", spark_partition_id()), col("lanes"))
        )
    )
    partitioned = salted.repartition("bucket", "lane").withColumn(
        "content", settings.content("row.text")
    )
    chain_window = Window.partitionBy("bucket", "lane", "key").orderBy(
        "content", desc("doc_id")
    )
    running_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = partitioned.withColumn(
        "heads_link", ~lag("content").over(chain_window).eqNullSafe(partitioned.content)
    )
    is_link_head = col("heads_link")
    return flagged.select(
        "bucket",
        "key",
        "lane",
        count_if(is_link_head).over(running_window).alias("link"),
        "heads_link",
        "doc_id",
        when(is_link_head, content_hash(col("content"))).alias("link_digest"),
        when(is_link_head & (col("lanes") > 1), col("content")).alias("shared_content"),
        when(is_link_head, col("row")).alias("row"),
    )


def _merge_lanes(postings: DataFrame) -> DataFrame:
    """Match each key's links across lanes by content, and pick the row to keep for each group."""
    link_sizes = postings.groupBy(*_LINK_COLUMNS).count()
    links = postings.where("heads_link").drop("row").join(link_sizes, _LINK_COLUMNS)
    unsalted_link = when(col("shared_content").isNull(), col("link"))
    group_window = Window.partitionBy("key", "shared_content", "private_link")
    rank_window = group_window.orderBy(desc("doc_id"), "lane")
    return links.withColumn("private_link", unsalted_link).select(
        *_LINK_COLUMNS,
        col("link_digest").alias("digest"),
        F.max("doc_id").over(group_window).alias("keep_id"),
        F.sum("count").over(group_window).alias("group_size"),
        (row_number().over(rank_window) == 1).alias("heads_group"),
    )
