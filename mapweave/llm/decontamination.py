"""Finds benchmark items in documents using size-partitioned MinHash containment search, entirely in Spark SQL.

A short item and a long document have near-zero Jaccard similarity, so their signatures are not compared
symmetrically. Instead, the item's MinHash sketch (its k smallest shingle hashes) is looked up among the document's
smallest hashes, and the fraction that matches estimates containment.

Items are partitioned by size, and each partition's k exceeds the number of missing shingles allowed for its largest
item. A document that meets the threshold therefore always matches part of the sketch, so there are no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    greatest,
    lit,
    log2,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from mapweave.llm.columns import let, row_key, sanitize_text, window_words, word_windows
from mapweave.operators.balance import lookup_join, adaptive_join, unique_column_name
from mapweave.storage import materialize

_WORD = r"[\p{L}\p{M}\p{N}]+"

# Sketch values beyond the allowed misses. Candidates need this many matches, so one chance hit is not enough.
_SPARE_VALUES = 2

# Shingles shared by more items than this (e.g. prompt boilerplate) would join them all to every matching document.
_STOCK_PHRASE_ITEMS = 16


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Annotate ``docs`` (``doc_id``, ``text``) with the benchmark ``items`` (``item_id``, ``text``) they contain.

    Words are lowercased runs of letters and digits. A document contains an item if it has at least a
    ``threshold`` fraction of the item's distinct shingles. ``leaks`` is a sorted array of the ``item_id`` and exact
    ``containment`` of each match, and ``contaminated`` is true if there are any.

    A document or item that is null or has fewer than ``shingle_words`` words has no shingles and never matches.
    Items are deduplicated, and if there are none, no document is contaminated. Long text is never truncated.
    Every document row is preserved and evaluated on its own text, even if ids are null or duplicated, and empty
    input gives empty output. Other columns pass through unless an output overwrites them. Document text is shuffled
    only if the candidate set is too large to broadcast.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sketches = materialize(
        _item_sketches(items, shingle_words, threshold), "item-sketches"
    )
    pairs_df = _candidate_pairs(docs, sketches, shingle_words)
    pairs_df = adaptive_join(
        pairs_df, sketches.select("item", "item_id", "wording"), "item"
    )
    key_col = unique_column_name("_row", docs)
    candidates_col = unique_column_name("_candidates", docs)
    candidate_items = collect_list(struct("item_id", "wording"))
    candidates_df = pairs_df.groupBy(col("row").alias(key_col)).agg(
        candidate_items.alias(candidates_col)
    )
    joined_df = adaptive_join(
        docs.withColumn(key_col, xxhash64(row_key())), candidates_df, key_col, "left"
    )
    leaks = when(
        col(candidates_col).isNotNull(),
        _verify_candidates(col(candidates_col), shingle_words, threshold),
    ).otherwise(array())
    return (
        joined_df.withColumn("leaks", leaks)
        .withColumn("contaminated", size("leaks") > 0)
        .drop(key_col, candidates_col)
    )


def _words() -> Column:
    return regexp_extract_all(lower(sanitize_text()), lit(_WORD), 0)


def _full_windows(words: Column, width: int) -> Column:
    return F.slice(
        word_windows(words, width), 1, greatest(size(words) - width + 1, lit(0))
    )


def _shingles(words: Column, width: int) -> Column:
    """Return the distinct shingles of an array of words, as strings."""
    windows = let(words, lambda word_array: _full_windows(word_array, width))
    return array_distinct(
        transform(windows, lambda window: concat_ws(" ", *window_words(window, width)))
    )


def _rank_shingle_hashes(items: DataFrame, width: int) -> DataFrame:
    """Return shingle ``hashes`` per distinct ``item`` that has any, sorted ascending with frequent shingles last."""
    distinct_df = (
        items.select("item_id", array_join(_words(), " ").alias("wording"))
        .where("wording != ''")
        .distinct()
    )
    distinct_df = distinct_df.withColumn("item", xxhash64("item_id", "wording"))
    shingles_df = distinct_df.select(
        "item", explode(_shingles(split("wording", " "), width)).alias("shingle")
    )
    hashes_df = shingles_df.select("item", xxhash64("shingle").alias("value"))
    frequent_df = (
        hashes_df.groupBy("value").count().where(col("count") > _STOCK_PHRASE_ITEMS)
    )
    ranked_hashes = sort_array(collect_list(struct("count", "value")))["value"].alias(
        "hashes"
    )
    return (
        lookup_join(hashes_df, frequent_df, "value", "left")
        .groupBy("item")
        .agg(ranked_hashes)
        .join(distinct_df, "item")
    )


def _item_sketches(items: DataFrame, width: int, threshold: float) -> DataFrame:
    """Compute each item's size ``partition``, ``sketch``, and the shingle and sketch value counts required to match."""

    def min_overlap(num_shingles: Column) -> Column:
        return greatest(ceil(num_shingles * threshold - 1e-9), lit(1)).cast("int")

    num_shingles = size("hashes")
    upper_bound = F.pow(2, ceil(log2(num_shingles))).cast("int")
    sketch = F.slice(
        "hashes", 1, upper_bound - min_overlap(upper_bound) + _SPARE_VALUES
    )
    return _rank_shingle_hashes(items, width).select(
        "item",
        "item_id",
        "wording",
        upper_bound.alias("partition"),
        sketch.alias("sketch"),
        min_overlap(num_shingles).alias("shingles_needed"),
        (size(sketch) - (num_shingles - min_overlap(num_shingles))).alias(
            "values_needed"
        ),
    )


def _candidate_pairs(docs: DataFrame, sketches: DataFrame, width: int) -> DataFrame:
    """Return the (``row``, ``item``) pairs whose sketches share at least ``values_needed`` hashes.

    A document's sketch contains its hashes up to the maximum sketch value of the partitions whose items could fit in it.
    """
    partition_stats = (
        sketches.groupBy("partition")
        .agg(F.max(array_max("sketch")), F.min("shingles_needed"))
        .collect()
    )
    num_shingles = size("words") - width + 1
    bounds_desc = sorted((stats[1:] for stats in partition_stats), reverse=True)
    hash_cutoff = coalesce(
        *(
            when(num_shingles >= min_shingles, lit(max_hash))
            for max_hash, min_shingles in bounds_desc
        ),
        lit(None).cast("long")
    )
    words_df = docs.select(xxhash64(row_key()).alias("row"), _words().alias("words"))
    with_cutoff_df = words_df.withColumns(
        {"size": num_shingles, "ceiling": hash_cutoff}
    )
    windows_df = with_cutoff_df.select(
        "row",
        "size",
        "ceiling",
        explode(_full_windows(col("words"), width)).alias("window"),
    )
    hashed_df = windows_df.withColumn(
        "value", xxhash64(concat_ws(" ", *window_words(col("window"), width)))
    )
    # Compare null-safely, or Spark would infer an IsNotNull filter on "ceiling" and tokenize every text again.
    doc_hashes_df = hashed_df.where("(value <= ceiling) <=> true").select(
        "row", "size", "value"
    )
    item_hashes_df = sketches.select(
        "item", "shingles_needed", "values_needed", explode("sketch").alias("value")
    )
    matches_df = adaptive_join(doc_hashes_df, item_hashes_df, "value").where(
        "(size >= shingles_needed) <=> true"
    )
    match_counts_df = matches_df.groupBy("row", "item", "values_needed").agg(
        size(collect_set("value")).alias("found")
    )
    return materialize(
        match_counts_df.where("found >= values_needed").select("row", "item"),
        "leak-candidates",
    )


def _verify_candidates(candidates: Column, width: int, threshold: float) -> Column:
    """Return the candidates whose exact containment, computed on shingle strings, meets the threshold."""

    def score_candidates(doc_shingles: Column) -> Column:
        def score_item(item: Column) -> Column:
            item_shingles = _shingles(split(item["wording"], " "), width)
            containment = let(
                item_shingles,
                lambda shingles: size(array_intersect(doc_shingles, shingles))
                / size(shingles),
            )
            return struct(
                item["item_id"].alias("item_id"), containment.alias("containment")
            )

        return transform(candidates, score_item)

    scored_items = let(_shingles(_words(), width), score_candidates)
    return sort_array(
        F.filter(scored_items, lambda item: item["containment"] >= threshold)
    )
