"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set: each shingle of five words weighs as often as it
occurs.  Every shingle spans a region of the plane of weight and time, and darts
fall on the region at random but fixed places.  Each dart names one of the
signature's coordinates, and the earliest dart there is the coordinate's value.
Two documents agree in a coordinate with the probability of their weighted Jaccard
similarity, and only as many darts are thrown as filling the coordinates takes, not
one pass over the shingles for each of them.

Bands of coordinates become join keys.  Within a band, documents are first compared
with their neighbours in the order of the next band and with one leader, which
connects a group of copies at the cost of its size and not its square.  Then all
pairs of a band that are not connected yet follow, unless their weights or whole
signatures rule them out.  Compared means exactly: on the whole multisets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.blocks import Runs, mix, shingles, slices, split_words, word_hashes
from tarmac.operators.graph import connected_components
from tarmac.sources.tables import shared_dir

BANDS, ROWS = 24, 5
# Members of a band that one task puts in order; larger bands are split.
BAND_LIMIT = 20_000
NEIGHBOURS = 2
# Members of a band on each side of one piece of the comparison of all with all.
BLOCK = 4_000


def weighted_shingles(owner: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit regions ``(owner, hash)`` of each shingle's weight: the n-th occurrence in a text is region n."""
    order = np.lexsort((key, owner))
    owner, key = owner[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(len(key))
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    return owner, mix(key + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def dart_signatures(owner: np.ndarray, region: np.ndarray, n_texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """Signatures of ``size`` coordinates, one row per text; texts without regions get zeros.

    The darts of a region arrive at exponential intervals, the same for every text that
    has the region.  A text sees those up to a time at which its signature is
    probably full; if a coordinate is still empty, it looks twice as long.
    """
    out = np.zeros((n_texts, size), np.uint64)
    weight = np.bincount(owner, minlength=n_texts)
    wanted = size * (np.log(size) + 3)
    todo = weight > 0
    while todo.any():
        live = todo[owner]
        who, seed = owner[live], region[live]
        limit = wanted / weight[who]
        time = np.zeros(len(who))
        slots, times, darts = [], [], []
        n = 0
        while len(who):
            n += 1
            dart = mix(seed + np.uint64(n * 0xD1B54A32D192ED03 % (1 << 64)))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            seen = time <= limit
            who, seed, limit, time, dart = who[seen], seed[seen], limit[seen], time[seen], mix(dart[seen] + np.uint64(1))
            slots.append(who * size + (dart % np.uint64(size)).astype(np.int64))
            times.append(time)
            darts.append(dart)
        slot, dart = np.concatenate(slots), np.concatenate(darts)
        latest_first = np.argsort(-np.concatenate(times), kind="stable")
        out[todo] = 0
        out.reshape(-1)[slot[latest_first]] = dart[latest_first]  # the earliest is written last
        todo &= (out == 0).any(1)
        wanted *= 2
    return out


def content_ids(texts, words) -> np.ndarray:
    """A 64-bit id of each text's sequence of words, never 0 unless it has none."""
    ids = Runs(word_hashes(texts, words), 2).hash(words.first[:-1], words.first[1:])
    return np.where(np.diff(words.first) > 0, ids | np.uint64(1), np.uint64(0)).astype(np.int64)


def sketch_documents(docs: DataFrame, id_type: str) -> DataFrame:
    """``(doc_id, content, weight, bands, coordinates)`` of every row, with one byte for each coordinate."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            owner, region = weighted_shingles(*shingles(texts))
            signature = dart_signatures(owner, region, batch.num_rows)
            bands = Runs(signature.reshape(-1)).hash(*(np.arange(batch.num_rows * BANDS) * ROWS + k for k in (0, ROWS)))
            bands = bands ^ np.tile(mix(np.arange(BANDS)), batch.num_rows)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS), pa.array(bands.astype(np.int64)))
            content = content_ids(texts, split_words(texts))
            weight = np.bincount(owner, minlength=batch.num_rows)
            coordinates = pa.array([row.tobytes() for row in signature.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(content), pa.array(weight, pa.int64()), lists, coordinates],
                ["doc_id", "content", "weight", "bands", "coordinates"],
            )

    return docs.mapInArrow(sketch, f"doc_id {id_type}, content bigint, weight bigint, bands array<bigint>, coordinates binary")


def band_members(sketches: DataFrame) -> DataFrame:
    """``(key, n, first, order, content, doc_id, weight)``: the contents of each band that holds several."""
    following = F.get("bands", (F.col("band") + 1) % BANDS)
    entries = sketches.select("content", "doc_id", "weight", "bands", F.posexplode("bands").alias("band", "key"))
    members = entries.groupBy("key", "content").agg(
        F.min("doc_id").alias("doc_id"), F.first("weight").alias("weight"), F.first(following).alias("order")
    )
    large = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("order").alias("first")).where(F.col("n") > 1).checkpoint()
    return members.join(large, "key")


def candidate_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of each member of a band with its leader and its neighbours."""
    member = F.struct("order", "content", "doc_id", "weight")
    # Members of a large band are dealt to several tasks by their order, so that similar ones stay together.
    part = F.when(F.col("n") > BAND_LIMIT, F.pmod("order", F.ceil(F.col("n") / BAND_LIMIT))).otherwise(0)
    members = members.select("key", part.alias("part"), member.alias("own"), (F.col("order") == F.col("first")).alias("leads"))
    ordered = Window.partitionBy("key", "part").orderBy("own")
    others = F.array(F.first("own").over(ordered), *(F.lag("own", k).over(ordered) for k in range(1, NEIGHBOURS + 1)))
    near = members.select("own", others.alias("others")).select("own", F.explode(F.array_distinct("others")).alias("other"))
    leaders = members.where("leads").groupBy("key").agg(F.min("own").alias("other"))
    split = members.where(F.col("part") > 0).join(leaders, "key").select("own", "other")
    pairs = near.unionByName(split).where(F.col("own.content") != F.col("other.content"))
    alike = F.least("own.weight", "other.weight") >= similarity * F.greatest("own.weight", "other.weight")
    ends = F.sort_array(F.array(*(F.struct(f"{c}.content", f"{c}.doc_id") for c in ("own", "other"))))
    return pairs.where(alike).select(ends[0].alias("a"), ends[1].alias("b")).distinct()


def region_sets(docs: DataFrame, wanted: DataFrame, id_type: str) -> DataFrame:
    """``(content, regions)``: the shingles of the texts ``wanted(content, doc_id)`` as sorted 32-bit hashes."""

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            owner, region = weighted_shingles(*shingles(texts))
            region = (region >> np.uint64(32)).astype(np.uint32)
            region = region[np.lexsort((region, owner))]
            ends = np.searchsorted(np.sort(owner), np.arange(batch.num_rows + 1))
            sets = pa.array([region[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            content = content_ids(texts, split_words(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(content), sets], ["doc_id", "content", "regions"])

    sets = docs.mapInArrow(regions, f"doc_id {id_type}, content bigint, regions binary")
    # One row per content: each is wanted by its first document; a repeated row is equal to it.
    same = sets["content"].eqNullSafe(wanted["content"]) & sets["doc_id"].eqNullSafe(wanted["doc_id"])
    return sets.join(wanted, same, "left_semi").select("content", "regions")


def alike(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    both = np.sort(np.concatenate([a, b]))
    common = np.count_nonzero(both[1:] == both[:-1])
    return common >= similarity * (len(both) - common) - 1e-9


def missing_links(docs: DataFrame, members: DataFrame, sketches: DataFrame, groups: DataFrame, id_type: str, similarity: float) -> DataFrame:
    """Links ``(src, dst)`` that connect the groups ``(node, component)`` within each band.

    Compares all pairs of a band that are in different groups, until a link connects
    these.  Signatures of alike texts agree in fewer coordinates than asked for here
    with a probability of about one in a million.
    """
    size = BANDS * ROWS
    least = size * similarity - 5 * (size * similarity * (1 - similarity)) ** 0.5
    labels = groups.select(F.col("node").alias("content"), "component")
    # Smaller bands have been compared in full.
    crowded = members.where(F.col("n") > NEIGHBOURS + 1).join(labels, "content", "left").select(
        "key", "n", "content", "doc_id", "weight", F.coalesce("component", "content").alias("component")
    )
    mixed = crowded.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    rest = crowded.join(mixed, "key", "left_semi").checkpoint()
    sets = region_sets(docs, rest.select("content", "doc_id").distinct(), id_type).dropDuplicates(["content"])
    signatures = sketches.groupBy("content").agg(F.first("bands").alias("bands"), F.first("coordinates").alias("coordinates"))
    blocks = F.ceil(F.col("n") / BLOCK)
    rest = rest.withColumn("block", F.pmod("content", blocks)).withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    piece = [F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")]
    rest = rest.select("key", *piece, "block", "content", "weight", "component").join(sets.join(signatures, "content"), "content")

    def links_of(piece: pa.Table) -> pa.RecordBatch:
        piece = piece.sort_by("weight").combine_chunks()
        key, content, weight, group, block = (piece[c].to_numpy().copy() for c in ("key", "content", "weight", "component", "block"))
        signature = np.frombuffer(b"".join(piece["coordinates"].to_pylist()), np.uint8).reshape(-1, size)
        bands = piece["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        earlier = bands[:, : np.argmax(bands[0] == key[0])]
        sets = [np.frombuffer(x, np.uint32) for x in piece["regions"].to_pylist()]
        across = block.min() < block.max()
        links = []
        for k, end in enumerate(np.searchsorted(weight, weight / similarity + 1e-6, "right")):
            apart = group[k + 1 : end] != group[k]
            if across:
                apart &= block[k + 1 : end] != block[k]
            at = np.flatnonzero(apart) + k + 1
            agree = np.count_nonzero(signature[at] == signature[k], axis=1)
            at = at[agree >= least][np.argsort(-agree[agree >= least], kind="stable")]
            # The first band that two texts share compares them.
            for other in at[~(earlier[at] == earlier[k]).any(1)]:
                if group[other] != group[k] and alike(sets[k], sets[other], similarity):
                    links.append(sorted((content[k], content[other])))
                    group[group == group[other]] = group[k]
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["src", "dst"])

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            ids = np.stack([rows[c].to_numpy() for c in ("key", "low", "high")])
            starts = [0, *(np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(0)) + 1)]
            for start, end in zip(starts, starts[1:]):
                yield links_of(rows.slice(start, end - start))
            held = rows.slice(starts[-1])
        if held is not None and held.num_rows:
            yield links_of(held)

    order = ["key", "low", "high"]
    return rest.repartition(*order).sortWithinPartitions(*order).mapInArrow(connect, "src bigint, dst bigint").distinct()


def similar_pairs(docs: DataFrame, pairs: DataFrame, id_type: str, similarity: float) -> DataFrame:
    """The pairs whose weighted Jaccard similarity is at least ``similarity``, as ``(src, dst)``."""
    pairs = pairs.checkpoint()
    sets = region_sets(docs, pairs.select("a").union(pairs.select("b")).distinct().select("a.*"), id_type)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("left"), batch.column("right")):
                keep.append(alike(*(np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b)), similarity))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("content").alias("src"), F.col("regions").alias("left"))
    right = sets.select(F.col("content").alias("dst"), F.col("regions").alias("right"))
    joined = pairs.select(F.col("a.content").alias("src"), F.col("b.content").alias("dst")).join(left, "src").join(right, "dst")
    return joined.select("src", "dst", "left", "right").mapInArrow(compare, "src bigint, dst bigint").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, n_links, component)`` of every text with links ``(src, dst)``."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    # Every text joins its smallest neighbour first, which leaves few links for the search for connected groups.
    nodes = both.groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("n_links"), F.least("node", F.min("dst")).alias("hub")
    ).checkpoint()
    ends = [nodes.select(F.col("node").alias(end), F.col("hub").alias(f"{end}_hub")) for end in ("src", "dst")]
    between = links.join(ends[0], "src").join(ends[1], "dst").select(F.col("src_hub").alias("src"), F.col("dst_hub").alias("dst"))
    hubs = connected_components(nodes.select(F.col("hub").alias("node")).distinct(), between.where("src <> dst").distinct())
    return nodes.join(hubs.withColumnRenamed("node", "hub"), "hub").select("node", "n_links", "component")


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Takes ``doc_id, text`` (other columns are ignored) and returns ``doc_id, class_id,
    n_links``, one row per input row.  Texts are linked if the multisets of their
    five-word shingles have a Jaccard similarity of at least ``similarity``; a text of
    fewer words counts as one shingle.  Classes are the connected groups, named by
    their smallest ``doc_id``; ``n_links`` counts the comparisons that confirmed a link of
    the text, which are not all of its links: texts already connected are not compared.  Texts with the same words are one text here and always share a
    class.  Null and empty texts are not alike: each row's class is its own ``doc_id``.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = sketch_documents(docs, id_type).checkpoint()
    filled = sketches.where(F.col("content") != 0)
    members = band_members(filled).checkpoint()
    links = similar_pairs(docs, candidate_pairs(members, similarity), id_type, similarity).checkpoint()
    groups = linked_groups(links)
    more = missing_links(docs, members, filled, groups, id_type, similarity).checkpoint()
    if not more.isEmpty():
        groups = linked_groups(links.unionByName(more).distinct().checkpoint())
    first = filled.groupBy("content").agg(F.min("doc_id").alias("first_doc"))
    contents = first.join(groups, first["content"] == groups["node"], "left").select(
        "content", "first_doc", F.coalesce("component", "content").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    names = contents.groupBy("component").agg(F.min("first_doc").alias("class_id"))
    classes = contents.join(names, "component").select("content", "class_id", "n_links")
    return sketches.join(classes, "content", "left").select(
        "doc_id",
        F.when(F.col("content") == 0, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
