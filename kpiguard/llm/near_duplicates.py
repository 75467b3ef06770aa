"""Exact groups of near-duplicate documents by the Jaccard similarity of word shingles.

Candidates come from a pigeonhole over a partition of the shingle universe. Sets are
put into size bands. In a band, hashing deals every set's shingles into the same number
of segments. Two similar sets differ in few shingles, so most of their segments are
equal, and each set needs to publish only its cheapest segments: those that the fewest
sets of the corpus have, so that documents which merely share a common passage do not
meet. In bands of short documents, where single segments
would say little, segments are larger and published with their one-deletion
neighbourhood, which allows one difference per segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiguard.llm.bounds import broadcast_if_small
from kpiguard.llm.columns import with_plain_names
from kpiguard.llm.components import connected_components, smallest_reachable
from kpiguard.llm.hashing import mix, shingles, stable_order, text_blocks, word_hashes
from kpiguard.llm.memory import tidy_batches, tidy_group

BAND_RATIO = 3
SHORT_SET = 26  # bands up to this size use one-deletion neighbourhoods
BUCKET_TEXT_BYTES = 16 << 20
FLUSHED_SIGNATURES = 1 << 19
CHUNK_MEMBERS = 2_000
SLOT_MEMBERS = 5_000  # members of small groups that are compared in one call
CHUNK_SHINGLES = 4_000_000  # of the sets that are compared in one call
COMPARED_BYTES = 1 << 23
LEADER_ROUNDS = 3
TOKEN_BYTES = 5
FILTER_BITS = 1 << 26
COUNT_BITS = 20  # segments are counted by this many bits of their signature
COUNT_BLOCK = 1 << 12


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    docs needs doc_id and text; other columns are ignored. A document's set holds its
    distinct width-word shingles (words are separated by ASCII white space, A-Z count
    as lower case); a shorter text has one shingle, a null, empty or blank one none and
    no links. Two documents are linked when 100 * intersection >= percent * union.
    Returns one row per input row: doc_id, n_shingles and component_id, the smallest
    doc_id of the group. Every link between different texts is found.

    Equal sets are one node, identified by a 64-bit hash, whatever their number. In the
    first passes every member of a group of equal segments is compared with one leader
    of the group, each time another; in the last one only members that are still in
    different components are.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_TEXT_BYTES + 1
    schema = "doc_id long, text_key long, n long, node long, outline binary, profile binary"
    table = docs.mapInArrow(tidy_batches(_each_block(width, _nodes)), schema).checkpoint()
    nodes = table.groupBy("node").agg(F.first("n").alias("n"), F.min("text_key").alias("text_key"), F.first("outline").alias("outline")).checkpoint()
    rarity = docs.sparkSession.sparkContext.broadcast(_segment_counts(docs, width, percent))
    groups = (
        docs.mapInArrow(tidy_batches(_signatures(width, percent, buckets, rarity)), "bucket int, nodes binary, counts binary, signatures binary")
        .groupBy("bucket").applyInArrow(tidy_group(_equal_segments), "group_id long, leader long, node long, times long")
        .groupBy("group_id", "leader", "node").agg(F.sum("times").alias("times")).checkpoint()
    )
    links = None
    for seed in range(LEADER_ROUNDS):
        pairs = _leader_pairs(groups, links, seed)
        closest = _possible(pairs, nodes, percent).groupBy("b").agg(F.max_by("a", F.struct("times", "a")).alias("a"))
        found = _verified(docs, closest.select("a", "b"), nodes, width, percent)
        links = found if links is None else links.union(found)
    links = links.union(_open_links(docs, groups, connected_components(links), nodes, table, width, percent))

    found = connected_components(links)
    rows = table.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = rows.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row of every group of near-duplicates, the one with the smallest doc_id; all columns are kept.

    Ids may be null or repeated: rows are told apart by a hash of id and text, which does
    not depend on their order, and of rows that agree in both one stays. Texts without
    words are in no group, so all their rows stay.
    """
    original, docs = docs.columns, with_plain_names(docs)
    keyed = docs.withColumn("_key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    groups = near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text"), width, percent)
    groups = groups.select(F.col("doc_id").alias("_key"), "component_id", (F.col("n_shingles") == 0).alias("_alone")).distinct()
    rows = groups.join(keyed.select("_key", "doc_id").distinct(), "_key")
    first = F.min_by(F.struct("_key", "_alone"), F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "_key"))
    kept = rows.groupBy("component_id", "_alone").agg(first.alias("first")).select("first.*")
    place = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    found = keyed.join(kept.hint("shuffle_hash"), "_key").withColumn("_place", place)
    return found.where(F.col("_alone") | (F.col("_place") == 1)).select(*[f"`{c}`" for c in docs.columns]).toDF(*original)


def _each_block(width: int, make: Callable[..., dict]) -> Callable:
    """Apply make to the shingle sets of every block of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts in text_blocks(batch[1]):
                values, at = shingles(*word_hashes(data, starts), width)
                yield pa.RecordBatch.from_pydict(make(batch.slice(first, len(at) - 1), values, at))

    return run


def _node_ids(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One 64-bit id per set, the same for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)))])
    return mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64)).astype(np.int64)


def _nodes(docs: pa.RecordBatch, values: np.ndarray, at: np.ndarray) -> dict:
    """Size, id and parities of each set, coarse (outline) and fine (profile)."""
    return {
        "doc_id": docs["doc_id"], "text_key": docs["text_key"], "n": np.diff(at), "node": _node_ids(values, at),
        "outline": pa.array(parities(values, at, 1), pa.binary()), "profile": pa.array(parities(values, at, 4), pa.binary()),
    }


def parities(values: np.ndarray, at: np.ndarray, fineness: int) -> list[bytes]:
    """One bit per part of the universe for every set: whether it holds an odd number of shingles there.

    Every shingle that only one of two sets has changes one bit, so two sets differ in at least as many
    shingles as their parities in bits. A set of n shingles has the next power of two from fineness * n on
    as its number of parts, 64 at least; the larger of two can be folded to the other's length. The finer the
    parts, the fewer differences cancel out: one part a shingle tells sets below a similarity of about 0.6
    from similar ones, four parts tell those just below the limit too.
    """
    size = np.diff(at)
    parts = fineness << np.ceil(np.log2(np.maximum(size, 64 // fineness))).astype(np.int64)
    first = np.cumsum(parts) - parts
    place = np.repeat(first, size) + (values & np.repeat(parts - 1, size).astype(np.uint64)).astype(np.int64)
    bits = np.packbits((np.bincount(place, minlength=int(parts.sum())) & 1).astype(np.uint8)).tobytes()
    return [bits[a : a + n] for a, n in zip((first // 8).tolist(), (parts // 8).tolist(), strict=True)]


class Parities:
    """Parities of several sets, folded to every shorter length that occurs among them."""

    def __init__(self, packed: list[bytes]):
        self.length = np.array([len(p) for p in packed], np.int64)
        self.folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for short in np.unique(self.length).tolist():
            parts, rows = [], []
            for long in np.unique(self.length[self.length >= short]).tolist():
                rows.append(np.flatnonzero(self.length == long))
                bits = np.frombuffer(b"".join(packed[i] for i in rows[-1]), np.uint64).reshape(len(rows[-1]), -1, short // 8)
                parts.append(np.bitwise_xor.reduce(bits, axis=1))
            place = np.zeros(len(packed), np.int64)
            place[np.concatenate(rows)] = np.arange(sum(map(len, rows)))
            self.folded[short] = place, np.concatenate(parts)

    def apart(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """In how many bits the sets x differ from the sets y, pair by pair."""
        found = np.zeros(len(x), np.int64)
        common = np.minimum(self.length[x], self.length[y])
        for short in np.unique(common).tolist():
            place, matrix = self.folded[short]
            here, step = np.flatnonzero(common == short), max(1, COMPARED_BYTES // short)
            for at in range(0, len(here), step):
                part = here[at : at + step]
                found[part] = np.bitwise_count(matrix[place[x[part]]] ^ matrix[place[y[part]]]).sum(axis=1)
        return found


def _segment_counts(docs: DataFrame, width: int, percent: int) -> np.ndarray:
    """How common the segments of all sets are, as the logarithm of their number, by the first bits of the signature.

    The table has a fixed size. Segments that share an entry are ranked alike, which costs a little
    selectivity and no link.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for _, data, starts in text_blocks(batch[0]):
                values, at = shingles(*word_hashes(data, starts), width)
                _, first = np.unique(_node_ids(values, at), return_index=True)
                wanted = np.zeros(len(at) - 1, bool)
                wanted[first] = True
                _, signatures = published_segments(values, at, wanted, percent)
                total += np.bincount((signatures >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        blocks = [b.tobytes() for b in total.reshape(-1, COUNT_BLOCK)]
        yield pa.RecordBatch.from_pydict({"block": np.arange(len(blocks), dtype=np.int32), "counts": pa.array(blocks, pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in table["counts"].to_pylist())
        return pa.table({"block": table["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, counts binary"
    found = docs.select("text").mapInArrow(tidy_batches(count), schema).groupBy("block").applyInArrow(add, schema).toPandas().sort_values("block")
    total = np.frombuffer(b"".join(map(bytes, found["counts"])), np.int64) if len(found) else np.zeros(1 << COUNT_BITS, np.int64)
    return np.round(8 * np.log2(total + 1)).astype(np.uint16)


def _signatures(width: int, percent: int, buckets: int, rarity: Broadcast) -> Callable:
    """Published segments of each distinct set of a partition, packed by bucket of the signature."""

    def pack(nodes: np.ndarray, signatures: np.ndarray) -> pa.RecordBatch:
        bucket = (signatures >> np.uint64(32)) % np.uint64(buckets)
        order = stable_order(bucket)
        nodes, signatures, bucket = nodes[order], signatures[order].astype(np.uint32), bucket[order]
        new = np.flatnonzero(np.r_[True, (nodes[1:] != nodes[:-1]) | (bucket[1:] != bucket[:-1])])
        counts = np.diff(np.r_[new, len(nodes)]).astype(np.uint32)
        cut = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        ends, parts = np.r_[cut[1:], len(nodes)], np.searchsorted(new, np.r_[cut, len(nodes)])
        part = lambda x: [x[a:b].tobytes() for a, b in zip(parts[:-1], parts[1:], strict=True)]
        return pa.RecordBatch.from_pydict({
            "bucket": bucket[cut].astype(np.int32), "nodes": part(nodes[new]), "counts": part(counts),
            "signatures": [signatures[a:b].tobytes() for a, b in zip(cut, ends, strict=True)],
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        waiting: list = []
        for batch in batches:
            for _, data, starts in text_blocks(batch[1]):
                values, at = shingles(*word_hashes(data, starts), width)
                nodes = _node_ids(values, at)
                fresh = np.zeros(len(nodes), bool)
                for i, node in enumerate(nodes.tolist()):
                    if node not in seen:
                        seen.add(node)
                        fresh[i] = True
                doc, signatures = published_segments(values, at, fresh, percent, rarity.value)
                waiting.append((nodes[doc], signatures))
                if sum(len(w[0]) for w in waiting) >= FLUSHED_SIGNATURES:
                    yield pack(*map(np.concatenate, zip(*waiting, strict=True)))
                    waiting = []
        if any(len(w[0]) for w in waiting):
            yield pack(*map(np.concatenate, zip(*waiting, strict=True)))

    return run


def published_segments(
    values: np.ndarray, at: np.ndarray, wanted: np.ndarray, percent: int, rarity: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """(set number, signature) of the segments that the wanted sets publish, or could publish without a rarity table.

    A set of n shingles differs from a similar set of at most N in at most
    (100 - percent) / (100 + percent) * (n + N) shingles. It publishes its segments in
    its own band, and in the next one if a similar set can lie there.
    """
    size = np.diff(at)
    lows = [1]
    while lows[-1] <= size.max(initial=1) * 2:
        lows.append(lows[-1] * BAND_RATIO)
    lows = np.array(lows)
    own = np.searchsorted(lows, size, "right") - 1
    found = []
    for step in (0, 1):
        band = own + step
        low, high = lows[band], lows[band] * BAND_RATIO - 1
        largest = np.minimum(high, size * 100 // percent)
        differ = (100 - percent) * (size + largest) // (100 + percent)
        use = wanted & (differ > 0) & (largest >= low)
        most = 2 * high * (100 - percent) // (100 + percent)
        for short in (True, False):
            sets = np.flatnonzero(use & ((high <= SHORT_SET) == short))
            if len(sets):
                segments = np.where(short, most // 2 + 1, high // 3 + 2)[sets]
                found.append(_segments(values, at, sets, segments, band[sets], differ[sets], short, rarity))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _segments(values, at, sets, segments, band, differ, short, rarity) -> tuple[np.ndarray, np.ndarray]:
    size = (at[1:] - at[:-1])[sets]
    row = np.repeat(np.arange(len(sets)), size)
    token = values[np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + at[sets][row]]
    first = np.cumsum(segments) - segments
    place = first[row] + ((token >> np.uint64(32)) * segments[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    weight = mix(token ^ np.uint64(0x2545F4914F6CDD1D))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(weight)])  # tokens ascend, so each segment is one run
    ends = np.cumsum(np.bincount(place, minlength=int(segments.sum())))
    held = np.diff(np.r_[0, ends])
    content = sums[ends] - sums[ends - held]
    owner = np.repeat(np.arange(len(sets)), segments)
    name = mix((np.arange(len(owner)) - first[owner]).astype(np.uint64) + (band[owner].astype(np.uint64) << np.uint64(40)))
    if short:
        return sets[np.r_[owner, row]], mix(np.r_[content, content[place] - weight] ^ np.r_[name, name[place]])
    signature = mix(content ^ name)
    if rarity is None:
        return sets[owner], signature
    common = rarity[(signature >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(np.uint64)
    cost = common << np.uint64(54) | signature >> np.uint64(10)
    dearest = np.array([  # rarest first, then by signature: the same order for all sets
        np.partition(cost[a : a + n], d)[d] if d < n else np.iinfo(np.uint64).max
        for a, n, d in zip(first.tolist(), segments.tolist(), differ.tolist(), strict=True)
    ], np.uint64)
    keep = cost <= dearest[owner]
    return sets[owner[keep]], signature[keep]


def _equal_segments(table: pa.Table) -> pa.Table:
    """Sets that published the same segment: one row per member, with the smallest member as leader."""
    join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    counts = join("counts", np.uint32)
    nodes = np.repeat(join("nodes", np.int64), counts)
    ranked = join("signatures", np.uint32).astype(np.uint64) << np.uint64(32) | np.arange(len(nodes), dtype=np.uint64)
    ranked.sort()
    signatures, nodes = ranked >> np.uint64(32), nodes[(ranked & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    same = np.r_[False, signatures[1:] == signatures[:-1], False]
    shared = same[1:] | same[:-1]
    signatures, nodes = signatures[shared], nodes[shared]
    order = np.lexsort((nodes, signatures))
    signatures, nodes = signatures[order], nodes[order]
    if len(nodes):
        keep = np.r_[True, (signatures[1:] != signatures[:-1]) | (nodes[1:] != nodes[:-1])]
        nodes, signatures = nodes[keep], signatures[keep]
    first = np.flatnonzero(np.r_[True, signatures[1:] != signatures[:-1]][: len(nodes)])
    count = np.diff(np.r_[first, len(nodes)])
    first, count = first[count > 1], count[count > 1]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(nodes.astype(np.uint64)))])
    group, chosen, times = np.unique(mix(sums[first + count] - sums[first]), return_index=True, return_counts=True)
    first, count = first[chosen], count[chosen]
    row = np.repeat(np.arange(len(group)), count)
    member = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
    return pa.table({"group_id": group.astype(np.int64)[row], "leader": nodes[first][row], "node": nodes[member], "times": times.astype(np.int64)[row]})


def _leader_pairs(groups: DataFrame, links: DataFrame | None, seed: int) -> DataFrame:
    """Pairs (a, b, times) of a group's leader and each member that no link has joined with it yet."""
    if links is None:
        rows = groups.where("leader != node").select(F.col("leader").alias("a"), F.col("node").alias("b"), "times")
    else:
        members = groups.select("group_id", "node", "times").join(connected_components(links), "node", "left") \
            .withColumn("component", F.coalesce("component", "node"))
        leader = F.min_by(F.struct("node", "component"), F.xxhash64("node", F.lit(seed)))
        leaders = members.groupBy("group_id").agg(leader.alias("leader"), F.min("component").alias("low"), F.max("component").alias("high"))
        rows = members.join(leaders.where("low != high").select("group_id", "leader"), "group_id") \
            .where("component != leader.component").select(F.col("leader.node").alias("a"), F.col("node").alias("b"), "times")
    return rows.groupBy("a", "b").agg(F.sum("times").alias("times"))


def _open_links(
    docs: DataFrame, groups: DataFrame, components: DataFrame, nodes: DataFrame, table: DataFrame, width: int, percent: int
) -> DataFrame:
    """Links (a, b) that join the components of all group members that are similar enough.

    The coarse parities find the members that may have a partner in another component. The fine ones put those that still
    may into clusters, each node into one. Only within clusters are sets compared, and only links that join components
    are returned: fewer than members.
    """
    members = groups.select("group_id", "node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    outlines = nodes.select("node", "n", F.col("outline").alias("profile"))
    near = _compared(members.withColumn("held", F.lit(0)), outlines, groups.count(), 0, percent).distinct().withColumn("held", F.lit(0)).checkpoint()
    wanted = broadcast_if_small(near.select("node").distinct().checkpoint())
    profiles = table.join(wanted, "node", "left_semi").select("node", "n", "profile").dropDuplicates(["node"])
    clusters = connected_components(_compared(near, profiles, near.count(), 0, percent, as_clusters=True))
    near = (
        clusters.select(F.col("component").alias("group_id"), "node").join(components, "node", "left")
        .join(nodes.select("node", F.col("n").alias("held")), "node")
        .select("group_id", "node", F.coalesce("component", "node").alias("component"), "held").checkpoint()
    )
    wanted = broadcast_if_small(near.select("node").distinct().checkpoint())
    profiles = table.join(wanted, "node", "left_semi").select("node", "n", "profile").dropDuplicates(["node"])
    sets = _sets_of(docs, nodes.select("node", "text_key").join(wanted, "node"), width).join(wanted, "node", "left_semi")
    size = near.agg(F.count("*"), F.coalesce(F.sum("held"), F.lit(0))).first()
    return _compared(near, profiles.join(sets, "node"), *size, percent).distinct().checkpoint()


def _compared(members: DataFrame, profiles: DataFrame, n_members: int, n_held: int, percent: int, as_clusters: bool = False) -> DataFrame:
    """Compare the members (group_id, node, component, held) of every group that lie in different components.

    Returns the members (group_id, node, component) that are in a possible pair, or as clusters, edges (a, b) that
    connect what possible pairs connect. If profiles has the sets as tokens, returns links (a, b) that join the
    components of all similar members instead. Small groups
    are compared many in a call; large ones are cut into chunks, with a call for each pair of chunks. A call
    gets a bounded number of members and, on average, of shingles (held, n_held in all).
    """
    with_sets = "tokens" in profiles.columns
    slots = max(n_members // SLOT_MEMBERS, n_held // CHUNK_SHINGLES) + 1
    partitions = max(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), slots // 16)
    chunks = F.ceil(F.greatest(F.count("*") / CHUNK_MEMBERS, F.sum("held") / CHUNK_SHINGLES)).cast("int")
    mixed = members.groupBy("group_id").agg(chunks.alias("chunks"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = mixed.where("low != high")
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    other = F.sequence(F.lit(0), F.col("chunks") - 1)
    slot = F.when(F.col("chunks") == 1, F.pmod("group_id", F.lit(slots))).otherwise(F.col("group_id"))
    rows = (
        members.join(mixed.select("group_id", "chunks"), "group_id").join(profiles, "node")
        .withColumn("slot", slot).withColumn("chunk", chunk).withColumn("other", F.explode(other))
        .withColumn("i", F.least("chunk", "other")).withColumn("j", F.greatest("chunk", "other"))
        .select("slot", "i", "j", "group_id", "chunk", "node", "component", *profiles.drop("node").columns)
        .repartition(partitions, "slot", "i", "j")
    )

    def compare(table: pa.Table) -> pa.Table:
        group, node, component, n, chunk = (table[c].to_numpy() for c in ("group_id", "node", "component", "n", "chunk"))
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        profiles = Parities(table["profile"].to_pylist())
        close = [np.zeros((0, 2), np.int64)]
        waiting: list[np.ndarray] = []

        def judge() -> None:
            x, y = np.concatenate(waiting).T
            near = (100 + percent) * profiles.apart(x, y) <= (100 - percent) * (n[x] + n[y])
            close.append(np.column_stack([x[near], y[near]]))
            waiting.clear()

        order = np.argsort(group, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            left, right = members[chunk[members] == i], members[chunk[members] == j]
            for x in np.array_split(left, len(left) * len(right) // COMPARED_BYTES + 1):
                small, large = np.minimum(n[x, None], n[right]), np.maximum(n[x, None], n[right])
                open_ = (component[x, None] != component[right]) & (100 * small >= percent * large)
                if i == j:
                    open_ &= node[x, None] < node[right]
                at, to = np.nonzero(open_)
                waiting.append(np.column_stack([x[at], right[to]]))
                if len(waiting) + len(at) > 1000:
                    judge()
        if waiting:
            judge()
        x, y = np.concatenate(close).T
        if with_sets:
            _, first = np.unique(np.column_stack([np.minimum(node[x], node[y]), np.maximum(node[x], node[y])]), axis=0, return_index=True)
            links = _joining(x[first], y[first], component, table["tokens"].combine_chunks(), percent)
            return pa.table({"a": node[links[:, 0]], "b": node[links[:, 1]]})
        if as_clusters:
            return pa.table(dict(zip("ab", smallest_reachable(node[x], node[y]), strict=True)))
        return table.select(["group_id", "node", "component"]).take(pa.array(np.union1d(x, y)))

    schema = "a long, b long" if with_sets or as_clusters else "group_id long, node long, component long"
    return rows.groupBy("slot", "i", "j").applyInArrow(tidy_group(compare), schema)


def _joining(x: np.ndarray, y: np.ndarray, component: np.ndarray, tokens: pa.Array, percent: int) -> np.ndarray:
    """Those of the pairs x, y that are similar enough and join two components which no pair before them has joined."""
    above: dict[int, int] = {}

    def top(c: int) -> int:
        while c in above:
            above[c] = c = above.get(above[c], above[c])
        return c

    links = []
    for a, b in zip(x.tolist(), y.tolist(), strict=True):
        p, q = top(int(component[a])), top(int(component[b]))
        if p != q and _similar(tokens[a], tokens[b], percent):
            above[p] = q
            links.append((a, b))
    return np.array(links, np.int64).reshape(-1, 2)


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, times) that size and coarse parities do not rule out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = (batch[c].to_numpy() for c in ("n", "m"))
            row = np.arange(len(n))
            apart = Parities(batch["p"].to_pylist() + batch["q"].to_pylist()).apart(row, row + len(n))
            close = (100 + percent) * apart <= (100 - percent) * (n + m)
            yield batch.select([0, 1, 2]).filter(pa.array(close & (100 * np.minimum(n, m) >= percent * np.maximum(n, m))))

    a = nodes.select(F.col("node").alias("a"), "n", F.col("outline").alias("p"))
    b = nodes.select(F.col("node").alias("b"), F.col("n").alias("m"), F.col("outline").alias("q"))
    rows = pairs.join(a, "a").join(b, "b").select("a", "b", "times", "n", "m", "p", "q")
    return rows.mapInArrow(tidy_batches(compare), "a long, b long, times long")


def _sets_of(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Shingle sets of the wanted nodes (with text_key, the hash of a text that has the set), and a few others.

    A set is returned as ascending 40-bit hashes. A Bloom filter of fixed size keeps most
    other texts from being cut into shingles again.
    """
    slot = F.pmod("text_key", F.lit(FILTER_BITS))
    words = wanted.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(text_key, {FILTER_BITS}) % 64 as int))")).alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["word"]] = words["bits"]
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def pick(docs: pa.RecordBatch, values: np.ndarray, at: np.ndarray) -> dict:
        packed = (values >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()
        tokens = [packed[TOKEN_BYTES * a : TOKEN_BYTES * b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        return {"node": _node_ids(values, at), "tokens": pa.array(tokens, pa.binary())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch["text_key"].to_numpy() % FILTER_BITS
            use = shared.value[place >> 6] >> (place & 63) & 1
            yield from _each_block(width, pick)([batch.filter(pa.array(use.astype(bool)))])

    return docs.mapInArrow(tidy_batches(run), "node long, tokens binary").dropDuplicates(["node"])


def _verified(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by exact intersection."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(x, y, percent) for x, y in zip(batch[2], batch[3], strict=True)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    pairs = pairs.checkpoint()
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    sets = _sets_of(docs, nodes.select("node", "text_key").join(ends, "node"), width)  # both joins read one shuffle
    a = sets.select(F.col("node").alias("a"), F.col("tokens").alias("x"))
    b = sets.select(F.col("node").alias("b"), F.col("tokens").alias("y"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "x", "y").mapInArrow(tidy_batches(compare), "a long, b long").checkpoint()


def _similar(x: pa.BinaryScalar, y: pa.BinaryScalar, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union of two packed sets."""
    both = np.concatenate([_unpacked(x.as_buffer()), _unpacked(y.as_buffer())])
    both.sort()
    same = int((both[1:] == both[:-1]).sum())
    return 100 * same >= percent * (len(both) - same)


def _unpacked(tokens: pa.Buffer) -> np.ndarray:
    wide = np.zeros((len(tokens) // TOKEN_BYTES, 8), np.uint8)
    wide[:, :TOKEN_BYTES] = np.frombuffer(tokens, np.uint8).reshape(-1, TOKEN_BYTES)
    return wide.view("<u8").ravel()
