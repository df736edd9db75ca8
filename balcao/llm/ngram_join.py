"""Similarity join of documents on word n-gram sets, with a token-group matrix.

Documents that agree in some part of their n-grams form a group around a leader.
Within a group, the token union of each block of members bounds how much a
document can have in common with any of them, and only blocks that can reach the
threshold are opened. Every link is decided on the exact sets.

The steps, all linear in the number of documents but for documents that sit
near the threshold within one group:

1. Documents with equal sets collapse into one class.
2. A hash deals the n-grams of a set to more parts than two similar sets can
   have differing n-grams, so these agree in a whole part. Each class is listed
   under its parts; the smallest class under a part is the leader of the others.
3. Most of those agree by chance. A sketch of a set, a bit for every n-gram or two,
   shows how far two sets are apart at least; members that it rules out for the leader
   and for all other members go before any set is sent.
4. Each member is compared with its leader. Two members that together differ
   from the leader by little enough are similar, so the member nearest to the
   leader links all of those at once.
5. Only the rest are looked up among the members, one block of them and one
   block of members at a time. In a large group, only those take part that share
   a rare n-gram with another member.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.llm.text import LOWER, SPACE, among, between, map_batches, mix, ragged, slices, window_hashes
from balcao.operators.components import components
from balcao.plans.workspace import new_folder, stored

#: Members of a group that one task looks through at once, and how many it looks up.
BLOCK = 1024
#: The same for sketches, which are far smaller than sets.
SKETCH_BLOCK = 4096


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least part / whole on sets of `words`-word n-grams."""

    words: int = 5
    part: int = 8
    whole: int = 10

    @property
    def difference_weight(self) -> int:
        return self.whole + self.part

    @property
    def size_weight(self) -> int:
        return self.whole - self.part

    def classes(self, largest: int) -> np.ndarray:
        """Smallest size of each size class; similar sets are in the same or in neighbouring classes."""
        sizes = [1]
        while sizes[-1] <= largest or len(sizes) < 3:
            sizes.append(sizes[-1] * self.whole // self.part + 1)
        return np.array([*sizes, sizes[-1] * self.whole // self.part + 1])


def slice_sets(part, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text of a slice, sorted within a text, and their number.

    A text with fewer words than an n-gram has its whole word sequence as the only one.
    """
    data = LOWER[part.data]
    starts, ends = part.runs(~SPACE[data])
    owner = part.owner(starts)
    hashes = between(part.prefix_hash(data), starts, ends)
    grams, first = window_hashes(hashes, owner, words)
    owners = [owner[first]]
    grams = [grams]
    n_words = np.bincount(owner, minlength=part.size)
    for size in range(1, words):
        short, at = window_hashes(hashes, owner, size)
        whole = n_words[owner[at]] == size
        grams.append(mix(short[whole] + np.uint64(size)))
        owners.append(owner[at][whole])
    grams, owners = np.concatenate(grams), np.concatenate(owners)
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return grams[new], np.bincount(owners[new], minlength=part.size)


def part_hashes(grams: np.ndarray, sizes: np.ndarray, rule: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts that each set is listed under, and their number for each set.

    `grams` holds the sets end to end. A set is dealt out once for its size class
    and once for the next, so that it meets similar sets of either. Sets that may
    agree in empty parts alone are listed under their smallest n-grams too, as
    unrelated sets would meet under an empty part.
    """
    bounds = rule.classes(int(sizes.max(initial=1)))
    keys, owners = [], []
    owner = np.repeat(np.arange(len(sizes)), sizes)
    sparse = np.zeros(len(sizes), dtype=bool)
    for step in (0, 1):
        kind = np.searchsorted(bounds, np.maximum(sizes, 1), side="right") - 1 + step
        differ = 2 * (bounds[kind + 1] - 1) * rule.size_weight // rule.difference_weight
        spare = 1 + differ // 8
        parts = np.where((sizes > 0) & (differ > 0), differ + 1 + spare, 0)
        begins = np.cumsum(parts) - parts
        used = parts[owner] > 0
        some, of = grams[used], owner[used]
        place = begins[of] + (mix(some ^ np.uint64(0xA0761D6478BD642F)) % parts[of].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(parts.sum(), dtype=np.uint64)
        np.add.at(sums, place, mix(some))
        filled = np.bincount(place, minlength=len(sums)) > 0
        holder = np.repeat(np.arange(len(sizes)), parts)
        number = (np.arange(len(sums)) - begins[holder]).astype(np.uint64)
        # Two sets can agree in empty parts alone only if both have more of them than there are spare parts.
        sparse |= np.bincount(holder[~filled], minlength=len(sizes)) > spare
        keys.append(mix(sums + mix(number + (kind[holder].astype(np.uint64) << np.uint64(40))))[filled])
        owners.append(holder[filled])
    # The smallest n-gram that two similar sets share has few others before it in either.
    some, of = grams[sparse[owner]], owner[sparse[owner]]
    order = np.lexsort((some, of))
    some, of = some[order], of[order]
    early = np.arange(len(of)) - np.searchsorted(of, of) <= sizes[of] * rule.size_weight // rule.whole
    keys.append(mix(some[early] ^ np.uint64(0x2545F4914F6CDD1D)))
    owners.append(of[early])
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    return keys[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(sizes))


def _identities(grams: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each set, which identify it."""
    ends = np.cumsum(sizes)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(grams)))
    mixed = np.concatenate(([np.uint64(0)], np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)))))
    return (sums[ends] - sums[ends - sizes]).view(np.int64), (mixed[ends] - mixed[ends - sizes]).view(np.int64)


def sketches(grams: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sketch of each set, and its length in 64-bit words, a power of two.

    A bit tells whether an odd number of n-grams falls on its place, so an n-gram
    that two sets do not share changes one bit at most.
    """
    counts = 1 << np.ceil(np.log2(np.maximum(sizes / 64, 1))).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    within = (mix(grams ^ np.uint64(0x8CB92BA72F3D8DD7)) % (64 * counts[owner]).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(64 * (np.cumsum(counts) - counts)[owner] + within, minlength=64 * counts.sum()) % 2 == 1
    return np.packbits(odd).view(np.int64), counts


def _folded(sketch: np.ndarray, length: int) -> np.ndarray:
    """Sketches of the same sets in fewer words; the last axis holds the words."""
    return np.bitwise_xor.reduce(sketch.reshape(*sketch.shape[:-1], -1, length), axis=-2)


def _possible(sizes: np.ndarray, size: int, one: np.ndarray, other: np.ndarray, rule: Similarity) -> np.ndarray:
    """Whether sets of these sizes and sketches can be similar."""
    bits = np.bitwise_count((one ^ other).view(np.uint64)).sum(axis=-1, dtype=np.int64)  # of signed words it counts those of the absolute value
    apart = np.maximum(bits, np.abs(sizes - size))
    return rule.difference_weight * apart <= rule.size_weight * (sizes + size)


def with_possible_partner(rows: pa.Table, rule: Similarity) -> np.ndarray:
    """Which asking rows (`asks`) can be similar to another row that is `held`, by their sketches.

    A row without a sketch can be similar to all.
    """
    held, asks, size = (rows.column(c).to_numpy() for c in ("held", "asks", "size"))
    sketch = rows.column("sketch").combine_chunks()
    if sketch.null_count:
        return asks
    words, starts = sketch.values.to_numpy(), sketch.offsets.to_numpy()
    counts, found = np.diff(starts), np.zeros(len(size), dtype=bool)
    for length in np.unique(counts):
        same = [np.flatnonzero(counts == c) for c in np.unique(counts) if c >= length]
        others = np.concatenate(same)
        folded = np.concatenate([_folded(words[starts[i][:, None] + np.arange(counts[i[0]])], length) for i in same])
        for place, i in enumerate(same[0]):
            near = _possible(size[others], size[i], folded, folded[place], rule)
            near[place] = False
            near = others[near]
            found[i] |= held[near].any()
            if held[i]:
                found[near] = True
    return found & asks


def _listed(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Per document: size of its set, two hashes that identify the set, and its sketch."""

    def make(batch: pa.RecordBatch):
        for part in slices(batch.column(1)):
            grams, sizes = slice_sets(part, rule.words)
            set_a, set_b = _identities(grams, sizes)
            words, counts = sketches(grams, sizes)
            yield {
                "doc_id": batch.column(0).slice(part.first, part.size),
                "n_shingles": pa.array(sizes),
                "set_a": pa.array(set_a, mask=sizes == 0),
                "set_b": pa.array(set_b, mask=sizes == 0),
                "sketch": ragged(words, counts),
            }

    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch array<bigint>"
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), schema, make)


def _parts(docs: DataFrame, rule: Similarity) -> DataFrame:
    """A row for each part that a document's set is listed under.

    Of equal sets, each task lists the parts of the first alone. The rows go
    straight to where they meet; they would fill more disk than the sets' texts.
    """
    seen: set[tuple[int, int]] = set()  # every task starts with an empty one

    def make(batch: pa.RecordBatch):
        for part in slices(batch.column(1)):
            grams, sizes = slice_sets(part, rule.words)
            set_a, set_b = _identities(grams, sizes)
            ids = batch.column(0).slice(part.first, part.size)
            new = ids.is_valid().to_numpy(zero_copy_only=False) & (sizes > 0)
            for i in np.flatnonzero(new):
                key = int(set_a[i]), int(set_b[i])
                new[i] = key not in seen
                seen.add(key)
            keys, counts = part_hashes(grams[np.repeat(new, sizes)], sizes[new], rule)
            # 48 bits are enough: what meets by chance is compared like the rest.
            yield {
                "part": pa.array((keys >> np.uint64(16)).view(np.int64)),
                "doc_id": ids.take(pa.array(np.repeat(np.flatnonzero(new), counts))),
            }

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), "part bigint, doc_id bigint", make)


def _under_leaders(listed: DataFrame) -> DataFrame:
    """Pairs of a document and the smallest one listed under the same part.

    Each task lists a set once, so many copies do not fill a part, and the
    sorted rows are read in one pass.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, leader = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            parts = np.concatenate((part, batch.column(0).to_numpy()))
            members = np.concatenate((leader, batch.column(1).to_numpy()))
            if not len(parts):
                continue
            first = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1])))
            leaders = np.repeat(members[first], np.diff(np.append(first, len(parts))))
            part, leader = parts[-1:], leaders[-1:]
            pairs = np.unique(np.stack((leaders, members))[:, leaders != members], axis=1)
            yield pa.RecordBatch.from_pydict({"leader": pa.array(pairs[0]), "member": pa.array(pairs[1])})

    dealt = listed.repartition("part").sortWithinPartitions("part", "doc_id")
    return dealt.select("part", "doc_id").mapInArrow(run, "leader bigint, member bigint").distinct()


def _with_possible_partners(pairs: DataFrame, listed: DataFrame, rule: Similarity) -> DataFrame:
    """Pairs of leader and member without the members that are similar to none of their group for sure."""
    the_set = F.struct("set_a", "set_b")
    # An id with several sets has no sketch, and rules nothing out.
    sketched = listed.filter("doc_id is not null").groupBy(F.col("doc_id").alias("member"))
    sketched = sketched.agg(F.max("n_shingles").alias("size"), F.when(F.min(the_set) == F.max(the_set), F.first("sketch")).alias("sketch"))
    leaders = sketched.select(F.col("member").alias("leader"), F.col("size").alias("leader_size"), F.col("sketch").alias("leader_sketch"))

    def compare(batch: pa.RecordBatch):
        leader, member, sizes, sketch, leader_sizes, leader_sketch = batch.columns
        linked = []
        for size, own, leader_size, lead in zip(sizes.to_numpy(), sketch, leader_sizes.to_numpy(), leader_sketch, strict=True):
            if not (own.is_valid and lead.is_valid):
                linked.append(True)
                continue
            own, lead = own.values.to_numpy(), lead.values.to_numpy()
            length = min(len(own), len(lead))
            linked.append(bool(_possible(size, leader_size, _folded(own, length), _folded(lead, length), rule)))
        yield {"leader": leader, "member": member, "linked": pa.array(linked, pa.bool_())}

    beside = pairs.join(sketched, "member").join(leaders, "leader").select("leader", "member", "size", "sketch", "leader_size", "leader_sketch")
    placed = stored(map_batches(beside, "leader bigint, member bigint, linked boolean", compare), "possible-links")

    def search(rows: pa.Table) -> pa.Table:
        return rows.filter(pa.array(with_possible_partner(rows, rule))).select(["leader", "member"])

    cells = _cells(placed, SKETCH_BLOCK).join(sketched, "member").groupBy("leader", "block", "asking_block")
    found = cells.applyInArrow(search, "leader bigint, member bigint").distinct()
    return placed.filter("linked").select("leader", "member").union(found)


def _sets(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Whole n-gram set of each document, sorted, and whether it leads a group."""

    def make(batch: pa.RecordBatch):
        for part in slices(batch.column(1)):
            grams, sizes = slice_sets(part, rule.words)
            yield {
                "id": batch.column(0).slice(part.first, part.size),
                "grams": ragged(grams.view(np.int64), sizes),
                "leads": batch.column(2).slice(part.first, part.size),
            }

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text", "leads"), "id bigint, grams array<bigint>, leads boolean", make)


def _against_leader(pairs: DataFrame) -> DataFrame:
    """Add how many n-grams each member and its leader do not share."""

    def make(batch: pa.RecordBatch):
        leader, member, own, lead = batch.columns
        sizes, apart = [], []
        for x, y in zip(own, lead, strict=True):
            x, y = x.values.to_numpy(zero_copy_only=False), y.values.to_numpy(zero_copy_only=False)
            sizes.append(len(x))
            apart.append(len(x) + len(y) - 2 * len(np.intersect1d(x, y, assume_unique=True)))
        yield {"leader": leader, "member": member, "size": pa.array(sizes, pa.int64()), "apart": pa.array(apart, pa.int64())}

    schema = "leader bigint, member bigint, size bigint, apart bigint"
    return map_batches(pairs.select("leader", "member", "grams", "leader_grams"), schema, make)


def _ancestor(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def link_block(rows: pd.DataFrame, rule: Similarity) -> list[tuple[int, int]]:
    """Links between the asking rows (`asks`) of a block and its members.

    Members that the leader links already (`linked`) form one component, so one
    link to any of them is enough; all components that can be reached are linked.
    """
    members, queries = rows[~rows["asks"]], rows[rows["asks"]]
    members = members.assign(first=[g[0] for g in members["grams"]]).sort_values(["first", "member"])
    ids, sets = members["member"].to_numpy(), [np.asarray(g) for g in members["grams"]]
    step = max(1, int(len(ids) ** 0.5))
    groups = [range(i, min(i + step, len(ids))) for i in range(0, len(ids), step)]
    unions = [np.unique(np.concatenate([sets[i] for i in group])) for group in groups]
    tokens = np.concatenate(unions)
    order = np.argsort(tokens, kind="stable")
    tokens, holders = tokens[order], np.repeat(np.arange(len(groups)), [len(u) for u in unions])[order]

    place: dict[int, int] = {}
    for i in (*ids, *queries["member"]):
        place.setdefault(i, len(place))
    parent, links = list(range(len(place))), []
    linked = [place[i] for i in members["member"][members["linked"].to_numpy()]]
    for i in linked:
        parent[_ancestor(parent, i)] = _ancestor(parent, linked[0])
    for x, grams in zip(queries["member"], queries["grams"], strict=True):
        grams = np.asarray(grams)
        lo, hi = np.searchsorted(tokens, grams, "left"), np.searchsorted(tokens, grams, "right")
        hits = np.repeat(lo - np.concatenate(([0], np.cumsum(hi - lo)[:-1])), hi - lo) + np.arange((hi - lo).sum())
        shared = np.bincount(holders[hits], minlength=len(groups))
        for g in np.flatnonzero(rule.whole * shared >= rule.part * len(grams)):
            for i in groups[g]:
                a, b = _ancestor(parent, place[x]), _ancestor(parent, place[ids[i]])
                least, most = sorted((len(grams), len(sets[i])))
                if a == b or rule.whole * least < rule.part * most:
                    continue
                common = len(np.intersect1d(grams, sets[i], assume_unique=True))
                if rule.whole * common >= rule.part * (least + most - common):
                    parent[a] = b
                    links.append((int(x), int(ids[i])))
    return links


def _with_rare_matches(placed: DataFrame, leaders: DataFrame, rule: Similarity) -> DataFrame:
    """Leader and member of each row that can be similar to another one than the leader.

    With the n-grams that the leader lacks in front, the first n-gram that two
    similar sets share is near the start of both, and nearer in the smaller one.
    """
    size = F.size("grams")
    ordered = F.concat(F.array_except("grams", "leader_grams"), F.array_intersect("grams", "leader_grams"))
    early = F.slice(ordered, F.lit(1), F.floor(size * rule.size_weight / rule.whole).cast("int") + 1)
    rare = placed.filter("leader != member").join(leaders, "leader")
    rare = rare.select("leader", "member", "linked", size.alias("size"), F.posexplode(early).alias("place", "gram"))
    small = F.col("place") <= F.floor(F.col("size") * rule.size_weight / rule.difference_weight)
    shared = rare.groupBy("leader", "gram").agg(F.count("*").alias("times"), F.max(small).alias("small"), F.min("linked").alias("linked"))
    shared = shared.filter("times > 1 and small and not linked").select("leader", "gram")
    return rare.join(shared, ["leader", "gram"], "left_semi").select("leader", "member").distinct()


def _cells(placed: DataFrame, block: int | None = None) -> DataFrame:
    """Rows to compare, dealt so that every asking row meets every member of its group once.

    A cell (leader, block, asking_block) holds about `block` members (`BLOCK` if not given) and as many asking rows.
    Where a row is a member and asks in the same cell, it is sent once.
    """
    block = block or BLOCK
    counts = placed.groupBy("leader").agg(
        F.count("*").alias("members"),
        F.ceil(F.count("*") / block).cast("int").alias("blocks"),
        F.ceil(F.count_if(~F.col("linked")) / block).cast("int").alias("asking_blocks"),
    )
    placed = placed.join(counts.filter("asking_blocks > 0 and members > 1").drop("members"), "leader")
    columns = ["leader", "member", "linked"]

    def own(blocks: str):
        return F.pmod(F.xxhash64("member"), F.col(blocks)).cast("int")

    def every(blocks: str):
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    # A group in which all are linked has no asking blocks and is gone by now.
    placed = placed.withColumns({"own_block": own("blocks"), "own_asking_block": own("asking_blocks")})
    held = placed.select(*columns, F.col("own_block").alias("block"), every("asking_blocks").alias("asking_block"), "own_asking_block")
    held = held.select(
        *columns, "block", "asking_block", F.lit(True).alias("held"), (~F.col("linked") & (F.col("asking_block") == F.col("own_asking_block"))).alias("asks")
    )
    asking = placed.filter("not linked and blocks > 1").select(
        *columns, every("blocks").alias("block"), F.col("own_asking_block").alias("asking_block"), F.lit(False).alias("held"), F.lit(True).alias("asks"), "own_block"
    )
    return held.union(asking.filter("block != own_block").drop("own_block"))


def _links(classes: DataFrame, listed: DataFrame, docs: DataFrame, rule: Similarity) -> DataFrame:
    """Enough links between class representatives to connect all that similar pairs connect."""
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        folder = new_folder(spark, name)
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    pairs = _under_leaders(_parts(docs, rule))
    for side in ("leader", "member"):  # each document gives way to the representative of its class
        of = classes.dropna(subset=["doc_id"]).select(F.col("doc_id").alias(side), F.col("class").alias(f"{side}_class")).distinct()
        pairs = pairs.join(of, side)
    pairs = pairs.filter("leader_class != member_class").select(F.col("leader_class").alias("leader"), F.col("member_class").alias("member"))
    pairs = written(pairs.distinct(), "possible-groups")
    pairs = written(_with_possible_partners(pairs, listed, rule), "groups")
    grouped = pairs.union(pairs.select("leader", "leader").distinct())

    involved = grouped.groupBy(F.col("member").alias("doc_id")).agg(F.max(F.col("leader") == F.col("member")).alias("leads"))
    involved = written(involved, "involved")
    texts = among(docs, involved, possibly=True).join(involved, "doc_id")
    sets = written(_sets(texts.dropDuplicates(["doc_id"]), rule), "sets")
    leaders = sets.filter("leads").select(F.col("id").alias("leader"), F.col("grams").alias("leader_grams"))
    sets = sets.select(F.col("id").alias("member"), "grams")
    compared = _against_leader(pairs.join(sets, "member").join(leaders, "leader"))
    itself = leaders.select("leader", F.col("leader").alias("member"), F.size("leader_grams").cast("bigint").alias("size"), F.lit(0).cast("bigint").alias("apart"))
    measured = written(compared.union(itself), "measured")

    # The margin of two members adds up: they are similar for sure if the sum is not above 0.
    margin = rule.difference_weight * F.col("apart") - rule.size_weight * F.col("size")
    nearest = measured.groupBy("leader").agg(
        F.min(F.struct(margin.alias("margin"), "member")).alias("nearest"), F.max(margin).alias("widest"), F.count("*").alias("members")
    )
    placed = measured.join(nearest, "leader").withColumn("linked", margin + F.col("nearest.margin") <= 0)
    stars = placed.filter("linked and member != nearest.member").select(F.col("member").alias("a"), F.col("nearest.member").alias("b"))

    # What is left to look up: groups in which some member is not linked.
    placed = placed.withColumn("linked", F.col("linked") | (F.col("member") == F.col("nearest.member")))
    placed = placed.filter("members > 2 and widest + nearest.margin > 0")
    large = placed.filter(F.col("members") > BLOCK)
    rare = written(_with_rare_matches(large.join(sets, "member"), leaders, rule), "rare-matches")
    large = large.join(rare, ["leader", "member"], "left_semi")
    placed = placed.filter(F.col("members") <= BLOCK).union(large.select(placed.columns))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = pd.concat([rows[rows["held"]].assign(asks=False), rows[rows["asks"]]])
        links = link_block(rows, rule) if rows["asks"].any() and not rows["asks"].all() else []
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    # The sets come last, so that they are shuffled to their cells alone.
    searched = _cells(placed).join(sets, "member").groupBy("leader", "block", "asking_block").applyInPandas(search, "a bigint, b bigint")
    return stars.union(searched)


def similar_documents(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Component of every document under links of similar n-gram sets.

    Returns doc_id, n_shingles and component_id (the smallest doc_id that links
    can reach, its own included), one row per input row. Null, empty and blank
    texts have an empty set and stand alone. Rows that share an id count as one
    document; a row without an id stands alone with a null component.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    listed_folder, folder = new_folder(spark, "listed"), new_folder(spark, "classes")
    _listed(docs, rule).write.parquet(listed_folder)
    listed = spark.read.parquet(listed_folder)
    classes = listed.filter("doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class"))
    classes = listed.join(classes, ["set_a", "set_b"], "left")
    classes.select("doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("class")).write.parquet(folder)
    classes = spark.read.parquet(folder)
    found = components(_links(classes, listed, docs, rule))
    return classes.join(found, F.col("class") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class")).alias("component_id")
    )


def without_near_copies(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """One document of each group of similar ones: that with the smallest doc_id.

    Repeated rows of the kept document leave one; different texts under its id
    all stay. Rows without an id stay.
    """
    ids = similar_documents(docs, rule).filter("doc_id is not null").groupBy("doc_id")
    ids = ids.agg(F.count("*").alias("times"), F.max(F.col("doc_id") == F.col("component_id")).alias("kept"))
    # Documents that stand alone under their id stay as they are, and their texts are not shuffled.
    others = stored(ids.filter("times > 1 or not kept"), "not-alone")
    gone = others.filter("not kept").select("doc_id")
    checked = among(docs, others, possibly=True).join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return among(docs, others, possibly=False).union(checked)


def document_ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingle sets are at least 90 % alike."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), Similarity(words=3, part=9, whole=10))
