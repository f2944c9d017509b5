"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their sets of distinct
five-word shingles is at least 0.8.  The join is a T-occurrence search: two
sets of which one has n shingles link only if they share T = ceil(0.8 n).
Inverted lists are divided by length.  Short lists are merged and give
candidates.  Long lists are never merged, only probed for the candidates left.

1. Equal sets become one set, so exact copies cost one row each.
2. ``_screened`` drops sets that cannot share enough shingles with any other.
   It counts the shingles that occur in one set only, which takes minima and
   counts per shingle and no posting list.
3. Each set's rarest n - T + 1 shingles are looked up.  Linked sets share one
   of them.  Lists of up to ``SHORT`` sets are merged: the occurrences of each
   pair are counted, and a pair that cannot reach the overlap on its other
   shingles is dropped.
4. A set that reaches longer lists consists mostly of frequent shingles: it
   belongs to a large family of near copies or is made of common passages.
   Each long list names a leader, and its members are compared with that
   leader alone.
5. Candidates are verified on whole sets and linked sets joined into
   components.
6. Two members x and y of a long list that miss a_x, a_y of the leader's m
   shingles and add b_x, b_y of their own can link only if
   5(a_x + a_y) + 4(b_x + b_y) - 9 s <= m, where s, the differences they
   share, is at most min(a_x, a_y) + min(common part of b_x, b_y).  Of the pairs
   that pass this bound, only those in different components are listed and
   compared.  Pages made from one template are mostly one component by then.

No step lists the pairs of a group of copies, and none drops a link between
components.  Links inside a component are not all listed, so they are not counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventlens.llm import wordhash
from eventlens.llm.arrow import list_column, map_batches
from eventlens.operators.components import connected_components
from eventlens.session import read_table, scoped_conf, stored

WORDS_PER_SHINGLE = 5
# Lists of at most this many sets are merged; longer ones are probed.
SHORT = 16
# Before Spark shuffles the texts to pick the candidates, it drops most others
# by a Bloom filter of 8 MB.  It is of use for up to some 10 million candidates;
# with more, Spark leaves it out and shuffles every text once.
BLOOM_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(8 << 23),
}


def _needed(n):
    """T: shingles that a set of n must share with a linked one, ceil(0.8 n)."""
    return (4 * n + 4) // 5


def _sets(batch: pa.RecordBatch, size: int, whole: bool) -> pa.RecordBatch:
    raw, bounds = wordhash.text_buffer(batch["text"])
    starts, _, hashes = wordhash.words(raw, bounds)
    rows = wordhash.row_bounds(starts, bounds)
    tokens, counts, names = [], [], []
    for a, b in zip(rows[:-1], rows[1:]):
        own = np.unique(wordhash.shingles(hashes[a:b], size)).view(np.int64)
        n = len(own)
        counts.append(n)
        # The hashes' sum, mixed so that it does not cancel against their xor, names the set.
        bits = own.view(np.uint64)
        name = wordhash.mix(wordhash.mix(bits.sum(keepdims=True) + np.uint64(n))
                            + np.bitwise_xor.reduce(bits, keepdims=True))
        names.append(name.view(np.int64)[0])
        tokens.append(own if whole else own[:n - _needed(n) + max(1, -(-n // 20))])
    return pa.record_batch([batch["doc_id"], batch["text_id"], pa.array(counts, pa.int64()),
                            pa.array(names, pa.int64()), list_column(tokens, pa.int64())],
                           names=["doc_id", "text_id", "n_shingles", "set_id", "tokens"])


def shingle_sets(docs: DataFrame, size: int = WORDS_PER_SHINGLE, whole: bool = True) -> DataFrame:
    """(doc_id, text_id, n_shingles, set_id, tokens) per document.

    ``text_id`` tells different texts of one ``doc_id`` apart.
    ``tokens`` are the sorted hashes of its distinct shingles, or with
    ``whole=False`` the first n - T + n/20 of them.
    """
    return map_batches(docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")), _sets,
                       "doc_id long, text_id long, n_shingles long, set_id long, tokens array<long>",
                       size=size, whole=whole)


def _screened(sets: DataFrame, sizes: DataFrame, enough) -> DataFrame:
    """Ids of the sets with at least ``enough`` tokens that another set has too.

    ``sizes`` has the number of tokens ``listed`` for each set.
    """
    lone = (sets.select("set_id", F.explode("tokens").alias("token"))
            .groupBy("token").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
            .filter("set_id = last")
            .groupBy("set_id").agg(F.count("*").alias("lone")))
    each = sizes.groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("listed").alias("listed"),
                                       F.min("doc_id").alias("doc_id"))
    return (each.join(lone, "set_id", "left")
            .filter(F.col("listed") - F.coalesce("lone", F.lit(0)) >= enough)
            .select("set_id", "doc_id"))


def _linked(shared, n, m):
    """Jaccard similarity of at least 0.8, in whole numbers."""
    return 100 * shared >= 80 * (n + m - shared)


def _rarest(sets: DataFrame) -> DataFrame:
    """(token, df, set_id, n, light): the looked-up shingles of each set.

    ``light`` counts the set's shingles on short lists.
    """
    posts = sets.select("set_id", "n_shingles", F.explode("tokens").alias("token"))
    df = posts.groupBy("token").agg(F.count("*").alias("df")).filter("df > 1")
    own = Window.partitionBy("set_id")
    # Shingles of this set alone come first in its order, so their number is enough.
    alone = F.col("n_shingles") - F.count("*").over(own)
    return (posts.join(df, "token")
            .withColumn("light", alone + F.count(F.when(F.col("df") <= SHORT, 1)).over(own))
            .withColumn("place", alone + F.row_number().over(own.orderBy("df", "token")))
            .filter(F.col("place") <= F.col("n_shingles") - _needed_col("n_shingles") + 1)
            .select("token", "df", "set_id", F.col("n_shingles").alias("n"), "light"))


def _needed_col(n: str):
    return F.floor((4 * F.col(n) + 4) / 5)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the sizes and the number of shared shingles."""
    left = sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("ta"))
    right = sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("tb"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumns({"n": F.size("ta"), "m": F.size("tb"),
                          "shared": F.size(F.array_intersect("ta", "tb"))})
            .drop("ta", "tb"))


def _from_short_lists(rare: DataFrame) -> DataFrame:
    """Pairs of sets that share enough shingles on short lists to allow a link."""
    lists = (rare.filter(F.col("df") <= SHORT)
             .groupBy("token").agg(F.sort_array(F.collect_list(F.struct("n", "set_id", "light"))).alias("on"))
             .filter(F.size("on") > 1)
             .select("on", F.posexplode("on").alias("k", "x")))
    later = F.filter(F.slice("on", F.col("k") + 2, SHORT), lambda y: 4 * y["n"] <= 5 * F.col("x.n"))
    counted = (lists.select("x", F.explode(later).alias("y"))
               .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"),
                       (F.col("x.n") + F.col("y.n")).alias("sizes"),
                       # What the sets can share among shingles that are not looked up, and on long lists.
                       (_needed_col("y.n") - 1 + F.least(_on_long_lists("x"), _on_long_lists("y"))).alias("rest"))
               .groupBy("a", "b").agg(F.count("*").alias("seen"), F.first("sizes").alias("sizes"),
                                      F.first("rest").alias("rest")))
    return counted.filter(9 * (F.col("seen") + F.col("rest")) >= 4 * F.col("sizes")).select("a", "b")


def _on_long_lists(x: str):
    """How many of the looked-up shingles of a set are on long lists."""
    return F.greatest(F.lit(0), F.col(f"{x}.n") - _needed_col(f"{x}.n") + 1 - F.col(f"{x}.light"))


def _with_leaders(rare: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of long lists compared with the leader of each list."""
    members = rare.filter(F.col("df") > SHORT)
    leaders = (members.groupBy("token").agg(F.min(F.struct("light", "set_id")).alias("lead"))
               .select("token", F.col("lead.set_id").alias("b"), F.col("lead.light").alias("lead_light")))
    pairs = (members.join(leaders, "token")
             .select(F.col("set_id").alias("a"), "b", "light", "lead_light").distinct())
    return stored(_compared(pairs, sets), "leaders")


def _between_components(near: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of members of a list, from different components, that may link
    although one of them does not link to the leader."""
    own = F.col("n") - F.col("shared")
    apart = near.join(found.withColumnRenamed("node", "a"), "a", "left").select(
        "b", "a", "m", F.coalesce("component", "a").alias("component"),
        _linked(F.col("shared"), F.col("n"), F.col("m")).alias("linked"),
        (F.col("m") - F.col("shared")).alias("miss"), own.alias("own"),
        # At most this many of a member's own shingles are on long lists.
        F.greatest(F.lit(0), F.least(own, own - F.col("light") + F.least("light", "lead_light"))).alias("common"))
    kind = ["component", "miss", "own", "common"]
    apart = stored(apart, "list-members")
    kinds = apart.select("b", "m", "linked", *kind).distinct()
    others = apart.select("b", *(F.col(c).alias(f"{c}2") for c in kind)).distinct()
    within = (5 * (F.col("miss") + F.col("miss2")) + 4 * (F.col("own") + F.col("own2"))
              - 9 * (F.least("miss", "miss2") + F.least("common", "common2")) <= F.col("m"))
    open_kinds = kinds.filter("not linked").join(others, "b").filter(F.col("component") != F.col("component2")).filter(within)
    second = apart.select("b", F.col("a").alias("y"), *(F.col(c).alias(f"{c}2") for c in kind))
    return (open_kinds.join(apart.filter("not linked").select("b", "a", *kind), ["b", *kind])
            .join(second, ["b", *(f"{c}2" for c in kind)])
            .select(F.least("a", "y").alias("a"), F.greatest("a", "y").alias("b")).distinct())


def _links(compared: DataFrame) -> DataFrame:
    return (compared.filter("a != b").filter(_linked(F.col("shared"), F.col("n"), F.col("m")))
            .select("a", "b"))


def _components(rare: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, component) of every set with a link."""
    near = _with_leaders(rare, sets)
    links = stored(_links(near).unionByName(_links(_compared(_from_short_lists(rare), sets))), "links")
    found = connected_components(links)
    more = stored(_between_components(near, found), "open-pairs")
    if more.isEmpty():
        return found
    joined = stored(_links(_compared(more, sets)), "more-links")
    return found if joined.isEmpty() else connected_components(
        joined.union(found.select("node", "component")))


def _one_row_each(sets: DataFrame, chosen: DataFrame, repeated: DataFrame) -> DataFrame:
    """``sets`` with one row per set: that of the document ``chosen`` for it.

    Only documents with a ``repeated`` id can hold a set twice, so only their
    rows are shuffled.
    """
    several = (sets.join(repeated, "doc_id", "left_semi").join(chosen, ["set_id", "doc_id"], "left_semi")
               .dropDuplicates(["set_id"]))
    return sets.join(repeated, "doc_id", "left_anti").unionByName(several)


def _grouped(docs: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text_id, n_shingles, set_id) per row of ``docs``, and for each set
    the ``component`` it belongs to and the smallest ``doc_id`` in it."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    listed = F.size("tokens").alias("listed")
    heads = shingle_sets(docs.filter("doc_id is not null"), size, whole=False)
    # Hashing the texts again later is cheaper than keeping the hashes on disk.
    sizes = stored(shingle_sets(docs, size, whole=False).select("doc_id", "text_id", "n_shingles", "set_id", listed),
                   "shingle-counts")
    some = sizes.filter("n_shingles > 0 and doc_id is not null")
    # A linked set shares the first n/25 of its common shingles at least.
    # Stored, since the join below may use these few ids twice.
    left = stored(_screened(heads, some, F.greatest(F.lit(1), F.floor(F.col("n") / 25))), "candidates")
    # Spark takes a Bloom filter only from a table with a condition; this one always holds.
    ids = left.filter(F.col("doc_id") >= -2**63).select("doc_id")
    again = docs.join(ids, "doc_id", "left_semi")
    repeated = stored(some.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    with scoped_conf(docs.sparkSession, BLOOM_FILTER):
        hashed = stored(shingle_sets(again, size), "shingle-sets")
    whole = _one_row_each(hashed, left, repeated)
    # Stored, so that the join knows how small it is before it moves the sets.
    kept = stored(_screened(whole, whole.select("doc_id", "n_shingles", "set_id", listed), _needed_col("n"))
                  .select("set_id"), "shared-ids")
    sets = stored(whole.join(kept, "set_id").select("set_id", "n_shingles", "tokens"), "shared-sets")

    rare = stored(_rarest(sets), "rare-shingles")
    found = _components(rare, sets)

    smallest = some.groupBy("set_id").agg(F.min("doc_id").alias("first_doc"))
    first = smallest.join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = (first.filter("component is not null").groupBy("component")
             .agg(F.min("first_doc").alias("component_id")))
    return sizes, (first.join(named, "component", "left")
                   .select("set_id", F.coalesce("component", "set_id").alias("component"),
                           F.coalesce("component_id", "first_doc").alias("component_id")))


def similarity_components(docs: DataFrame, size: int = WORDS_PER_SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    links, the document's own included.  A null or empty text, or one without
    words, has 0 shingles and links with nothing.  Repeated rows are copies.
    A row without ``doc_id`` is counted but links with nothing, and its
    component is null.  Other columns of ``docs`` are ignored.
    """
    sizes, classes = _grouped(docs, size)
    return (sizes.join(classes.drop("component"), "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, size: int = WORDS_PER_SHINGLE) -> DataFrame:
    """``docs`` with one row of each linked group: one with the smallest ``doc_id``.

    An id with several texts is decided text by text.  Of repeated rows one
    stays.  Rows without words or without ``doc_id`` are all kept.
    """
    sizes, classes = _grouped(docs, size)
    rows = (sizes.filter("n_shingles > 0 and doc_id is not null").join(classes, "set_id")
            .groupBy("component", F.struct("doc_id", "text_id").alias("key")).agg(F.count("*").alias("n")))
    first = rows.groupBy("component").agg(F.min("key").alias("first"), F.sum("n").alias("all")).filter("all > 1")
    judged = stored(rows.join(first, "component").select("key", (F.col("key") == F.col("first")).alias("stays"), "n")
                    .filter("not stays or n > 1"), "copies")
    # The columns travel as one value, so none can clash with the key.
    work = docs.select(F.struct(*docs.columns).alias("row"),
                       F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id")).alias("key"))
    repeated = work.join(judged.filter("stays").select("key"), "key", "left_semi").dropDuplicates(["key"])
    kept = work.join(judged.select("key"), "key", "left_anti").select("row").unionByName(repeated.select("row"))
    return kept.select("row.*")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similarity_components(read_table(spark, tables_dir, "documents"))
