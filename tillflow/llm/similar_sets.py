"""Groups of documents whose sets of word shingles are similar, found without missing a link."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.shingles import mixed, shingle_sets
from tillflow.operators.components import connected_components
from tillflow.operators.joins import bounded, materialized

#: A key held by more sets than this is crowded: its sets are compared with one of them first.
CROWD = 32
#: What the keys that similar sets share weigh together, at least. Half of it lies in uncrowded keys
#: or half in crowded ones, so sets that share less of either are no candidates.
SHARED = 1 << 20
#: Sets that a search by segments may compare one set with; beyond that, blocks are compared.
PARTNERS = 64
#: Candidate pairs that a task adds up before it passes them on.
PAIRS_HELD = 50_000
#: Tokens of the sets that tasks search for at once (8 bytes each).
BLOCK_TOKENS = 1_000_000
#: Sets hashed together.
SETS_AT_ONCE = 200


def fingerprint(tokens: np.ndarray) -> int:
    """A hash of a whole set, as a signed 64-bit number."""
    total = np.add.reduce(mixed(tokens), dtype=np.uint64) + np.uint64(len(tokens))
    return int(mixed(total[None])[0].astype(np.int64)) if len(tokens) else 0


class Segments:
    """The tokens of many sets dealt into segments by hash, for sets of one band of sizes each.

    A band holds the sizes above half of `top` and up to it. All sets of a band are cut into the
    same segments, so that sets which differ in d tokens agree in all but d segments. Segments have
    one or two tokens on average, one in small sets: enough segments to share, with probability
    1 - 1e-9 or more for each set.
    """

    def __init__(self, tokens: np.ndarray, owner: np.ndarray, top: np.ndarray) -> None:
        count = np.where(top <= 32, 1 << 40, np.where(top == 64, top, -(-2 * top // 5))).astype(np.uint64)
        salt = mixed(top.astype(np.uint64))
        place = mixed(tokens ^ salt[owner]) % count[owner]
        order = np.lexsort((place, owner))
        self.owner, place, parts = owner[order], place[order], mixed(tokens[order] + np.uint64(1))
        first = np.ones(len(order), bool)
        first[1:] = (place[1:] != place[:-1]) | (self.owner[1:] != self.owner[:-1])
        starts = np.flatnonzero(first)
        sums = np.add.reduceat(parts, starts) if len(starts) else parts
        spot = mixed(place + salt[self.owner])
        #: Of each nonempty segment: its set and the hash of its place and tokens.
        self.set = self.owner[starts]
        self.key = mixed(sums ^ spot[starts])
        #: Of each token: its segment's key without it.
        of = np.cumsum(first) - 1
        self.segment = of
        self.without = mixed((sums[of] - parts) ^ spot) if len(starts) else parts


def views(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set, top of the band, most tokens in which a similar set of that band differs).

    Sets are similar if their shingles in common are at least 80 % of all they hold. Then the larger has at
    most 5/4 the size, and they differ in at most a ninth of their sizes' sum. A set is compared in
    its own band, and in the next one if a similar set can lie there.
    """
    own = np.arange(len(sizes))
    top = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    largest = sizes * 5 // 4
    above = largest > top
    differ = np.concatenate(((sizes + np.minimum(largest, top)) // 9, ((sizes + largest) // 9)[above]))
    return np.concatenate((own, own[above])), np.concatenate((top, 2 * top[above])), differ


def least_shared(top: int) -> int:
    """How many segments all similar sets of a band share, and more: few sets come near the limit."""
    return top // 16 if top > 64 else 6 if top > 16 else max(1, top // 4)


def weight(key: int) -> int:
    """What a key of `segment_keys` weighs: its last six bits tell its band."""
    return -(-SHARED // least_shared(1 << (key & 63)))


def segment_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(set, key) such that the keys that similar sets share weigh SHARED or more.

    Sets that differ in d tokens disagree in at most d segment keys. Under one common order of
    keys, the first d + k of either set then hold k keys of both, if they share as many.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    of, top, differ = views(sizes)
    tokens = np.concatenate([sets[s] for s in of]) if len(of) else np.zeros(0, np.uint64)
    found = Segments(tokens, np.repeat(np.arange(len(of)), sizes[of]), top)
    band = np.log2(top).astype(np.uint64)
    keys = (found.key & ~np.uint64(63)) | band[found.set]
    order = np.lexsort((keys, found.set))
    view, key = found.set[order], keys[order]
    rank = np.arange(len(view)) - np.searchsorted(view, view)
    kept = rank < (differ + np.array([least_shared(int(t)) for t in top], np.int64))[view]
    return of[view[kept]], key[kept]


def _fingerprints(documents: DataFrame, key: str, text: str, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(fingerprint(s), len(s)) for s in shingle_sets(batch.column(1), size)]
            prints, sizes = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.record_batch([batch.column(0), pa.array(prints), pa.array(sizes)], [key, "print", "n"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, print long, n long")


def _keys(documents: DataFrame, text: str, size: int) -> DataFrame:
    """(key, print) of every distinct set; copies in the same task count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sets, prints = [], []
            for row, tokens in enumerate(shingle_sets(batch.column(0), size)):
                own = fingerprint(tokens)
                if len(tokens) and own not in seen:
                    seen.add(own)
                    sets.append(tokens)
                    prints.append(own)
                if sets and (len(sets) == SETS_AT_ONCE or row == len(batch) - 1):
                    of, keys = segment_keys(sets)
                    yield pa.record_batch([pa.array(keys.astype(np.int64)), pa.array(np.array(prints)[of])], ["key", "print"])
                    sets, prints = [], []

    return documents.select(text).mapInArrow(run, "key long, print long")


def _share_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key: the pairs (a, b) of sets with common keys and what those weigh, and
    for a crowded key its sets (a, key) and its weight."""
    held_key, held, crowded = None, [], False
    pairs: Counter = Counter()

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[i] for r in found], pa.int64()) for i in range(4)], ["a", "b", "key", "weight"])

    def close() -> list[tuple]:
        members = sorted(set(held))
        if crowded or len(members) > CROWD:
            return [(m, None, held_key, weight(held_key)) for m in members]
        own = weight(held_key) if held else 0
        for i, b in enumerate(members):
            for a in members[:i]:
                pairs[a, b] += own
        return []

    for batch in batches:
        keys, prints = (c.to_numpy() for c in batch.columns)
        bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        sizes = np.diff(bounds)
        # Only the first and last key may go on in another batch; of the others, single ones are done.
        active = sizes > 1
        active[[0, -1]] = True
        found: list[tuple] = []
        for g in np.flatnonzero(active):
            key, members = int(keys[bounds[g]]), prints[bounds[g] : bounds[g + 1]].tolist()
            if key != held_key:
                found += close()
                held_key, held, crowded = key, [], False
            held += members
            if len(held) > 100 * CROWD and len(set(held)) > CROWD:
                found += [(m, None, key, weight(key)) for m in set(held)]
                held, crowded = [], True
        if len(pairs) > PAIRS_HELD:
            found += [(a, b, None, n) for (a, b), n in pairs.items()]
            pairs.clear()
        yield rows(found)
    yield rows(close() + [(a, b, None, n) for (a, b), n in pairs.items()])


def _sets(documents: DataFrame, wanted: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """The tokens of the wanted sets (print, first), read from the document `first`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, found = batch.column(1).to_numpy(), list(shingle_sets(batch.column(0), size))
            kept = [i for i, s in enumerate(found) if fingerprint(s) == prints[i]]
            yield pa.record_batch(
                [pa.array(prints[kept]), pa.array([found[i].tobytes() for i in kept], pa.binary())], ["print", "tokens"]
            )

    own = documents.select(F.col(key).alias("first"), F.col(text).alias("text"))
    rows = own.join(bounded(wanted), "first").select("text", "print")
    return materialized(rows.mapInArrow(run, "print long, tokens binary"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([np.frombuffer(t.as_py(), np.uint64) for t in batch.column(c)] for c in (2, 3))
            yield batch.select([0, 1]).filter(pa.array([similar(x, y) for x, y in zip(a, b, strict=True)], pa.bool_()))

    joined = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    return joined.select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long")


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets have at least 80 % of their elements in common."""
    if 5 * min(len(a), len(b)) < 4 * max(len(a), len(b)):
        return False
    common = len(a) + len(b) - len(np.unique(np.concatenate((a, b))))
    return 100 * common >= 80 * (len(a) + len(b) - common)


def _of_sets(sets: DataFrame, rows_of, schema: str) -> DataFrame:
    """Rows that `rows_of` (prints, list of token sets) makes of the sets, column by column."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SETS_AT_ONCE):
                part = batch.slice(at, SETS_AT_ONCE)
                tokens = [np.frombuffer(t.as_py(), np.uint64) for t in part.column(1)]
                columns = rows_of(part.column(0).to_numpy(), tokens)
                yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], names)

    return sets.select("print", "tokens").mapInArrow(run, schema)


def _dealt(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, Segments]:
    """The views of the sets and their segments."""
    sizes = np.array([len(s) for s in sets], np.int64)
    of, top, differ = views(sizes)
    return of, top, differ, Segments(np.concatenate([sets[s] for s in of]), np.repeat(np.arange(len(of)), sizes[of]), top)


def _segment_rows(prints: np.ndarray, sets: list[np.ndarray]) -> list[np.ndarray]:
    """Keys of every segment, and of every segment without one of its tokens (`cut` is 1)."""
    of, _, _, found = _dealt(sets)
    keys = np.concatenate((found.key, found.without))
    owner = np.concatenate((prints[of[found.set]], prints[of[found.owner]]))
    return [keys, owner, np.repeat([0, 1], [len(found.key), len(found.without)])]


def _whole_segments(prints: np.ndarray, sets: list[np.ndarray]) -> list[np.ndarray]:
    of, _, _, found = _dealt(sets)
    return [found.key, prints[of[found.set]]]


def _least_common(prints: np.ndarray, sets: list[np.ndarray]) -> list[np.ndarray]:
    """How many of its segments each set shares with any similar one, at least."""
    of, _, differ, found = _dealt(sets)
    common = np.bincount(found.set, minlength=len(of)) - differ
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, of, common)
    return [prints, least]


def allocate(equal: np.ndarray, near: np.ndarray, differ: int) -> np.ndarray | None:
    """How each segment of a set is searched, such that every similar set is met in one of them.

    -1: not at all; 0: equal segments; 1: also segments with one token more or less. A set that
    differs in `differ` tokens at most is met if the levels, each plus one, add up to more than
    that. `equal` and `near` are the sets met by either search; the cheapest steps are taken, and
    None is returned if they meet more than PARTNERS.
    """
    chosen = np.argsort(np.concatenate((equal, np.maximum(equal, near))), kind="stable")[: differ + 1]
    if len(chosen) <= differ or np.concatenate((equal, near))[chosen].sum() > PARTNERS:
        return None
    return np.bincount(chosen % len(equal), minlength=len(equal)) - 1


def _probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys under which each undecided set meets others; `cut` is the most that the found key may be cut.

    A set that meets too many gives one row with `cut` -1.
    """
    for batch in batches:
        rows: list[tuple[np.ndarray, int, int]] = []
        for print_, tokens, keys, whole, cut in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            _, _, differ, found = _dealt([np.frombuffer(tokens, np.uint64)])
            held = dict(zip(keys, zip(whole, cut, strict=True), strict=True))
            met = np.array([held.get(k, (0, 0)) for k in found.key.astype(np.int64).tolist()]).reshape(-1, 2)
            met_without = np.array([held.get(k, (0, 0))[0] for k in found.without.astype(np.int64).tolist()])
            equal = np.maximum(met[:, 0] - 1, 0)  # it meets itself, too
            near = np.bincount(found.segment, met_without, len(found.key)).astype(np.int64) + met[:, 1]
            single = np.bincount(found.segment, minlength=len(found.key)) == 1
            near[single] = PARTNERS + 1  # without its token it is empty, and empty segments have no key
            own: list[tuple[np.ndarray, int, int]] = []
            for view in range(len(differ)):
                mine = np.flatnonzero(found.set == view)
                level = allocate(equal[mine], near[mine], int(differ[view]))
                if level is None:
                    own = [(np.zeros(1, np.uint64), print_, -1)]
                    break
                wide = np.zeros(len(found.key), bool)
                wide[mine[level == 1]] = True
                own.append((found.key[mine[(level == 0) & (equal[mine] > 0)]], print_, 0))
                own.append((found.key[mine[(level == 1) & (equal[mine] + met[mine, 1] > 0)]], print_, 1))
                own.append((found.without[wide[found.segment] & (met_without > 0)], print_, 0))
            rows += own
        sizes = [len(k) for k, _, _ in rows]
        yield pa.record_batch(
            [
                pa.array(np.concatenate([np.zeros(0, np.uint64), *(k for k, _, _ in rows)]).astype(np.int64)),
                pa.array(np.repeat(np.array([p for _, p, _ in rows], np.int64), sizes)),
                pa.array(np.repeat(np.array([c for _, _, c in rows], np.int64), sizes)),
            ],
            ["key", "a", "cut"],
        )


def _neighbours(undecided: DataFrame, crowd: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs of the undecided sets (print) with the crowd's, and those sets still undecided."""
    index = _of_sets(crowd, _segment_rows, "key long, b long, held long")
    searching = crowd.join(undecided, "print", "left_semi")
    # A set of which too few segments occur in any other has no similar set.
    common = _of_sets(crowd, _whole_segments, "key long, b long").groupBy("key").agg(F.min("b").alias("low"), F.max("b").alias("high")).where("low != high")
    own = _of_sets(searching, _whole_segments, "key long, print long")
    shared = own.join(common, "key", "left_semi").groupBy("print").count()
    least = _of_sets(searching, _least_common, "print long, least long")
    hopeful = shared.join(least, "print").where(F.col("count") >= F.col("least")).select("print")
    searching = materialized(searching.join(hopeful, "print", "left_semi"))
    asked = _of_sets(searching, _segment_rows, "key long, a long, asked long").distinct()
    counts = index.groupBy("key").agg(F.sum(1 - F.col("held")).alias("whole"), F.sum("held").alias("cut"))
    # A whole segment meets other whole ones and cut ones, a cut segment only whole ones.
    meets = F.when(F.col("asked") == 0, F.col("whole") + F.col("cut") > 1).otherwise(F.col("whole") > 0)
    others = asked.alias("own").join(counts, (F.col("own.key") == counts["key"]) & meets).select("own.a", counts["*"]).groupBy("a")
    met = others.agg(*(F.collect_list(c).alias(c) for c in ("key", "whole", "cut")))
    rows = searching.join(met, F.col("print") == F.col("a"), "left")
    lists = [F.coalesce(c, F.array().cast("array<long>")).alias(c) for c in ("key", "whole", "cut")]
    probes = materialized(rows.select("print", "tokens", *lists).mapInArrow(_probes, "key long, a long, cut long"))
    pairs = probes.where("cut >= 0").join(index, "key").where("held <= cut and a != b").select("a", "b").distinct()
    return pairs, probes.where("cut < 0").select(F.col("a").alias("print")).distinct()


def _searched(queries: DataFrame, crowd: DataFrame) -> DataFrame:
    """Links (a, b) of the query sets with any of the crowd: blocks of queries are compared with every set."""
    queries = materialized(queries.join(crowd, "print"))
    blocks = -(-(queries.agg(F.sum(F.length("tokens"))).first()[0] or 0) // (8 * BLOCK_TOKENS))
    links = crowd.sparkSession.createDataFrame([], "a long, b long")
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("print"), F.lit(blocks)) == block).toArrow()
        if not len(rows):
            continue
        prints, sets = rows["print"].to_numpy(), [np.frombuffer(t, np.uint64) for t in rows["tokens"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        shared = crowd.sparkSession.sparkContext.broadcast((prints, sizes, tokens[order], np.repeat(np.arange(len(sets)), sizes)[order]))

        def compare(own: np.ndarray, found: list[np.ndarray], shared=shared) -> list[np.ndarray]:
            prints, sizes, tokens, owner = shared.value
            a, b = [], []
            for print_, members in zip(own, found, strict=True):
                low, high = np.searchsorted(tokens, members, "left"), np.searchsorted(tokens, members, "right")
                hit = [owner[x:y] for x, y in zip(low, high, strict=True) if y > x]
                common = np.bincount(np.concatenate([np.zeros(0, np.int64), *hit]), minlength=len(sizes))
                near = np.flatnonzero((100 * common >= 80 * (sizes + len(members) - common)) & (prints != print_))
                a.append(prints[near])
                b.append(np.full(len(near), print_))
            return [np.concatenate(a), np.concatenate(b)]

        links = links.unionByName(_of_sets(crowd, compare, "a long, b long"))
    return links


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5) -> DataFrame:
    """Each document with the component of documents that links of similar texts connect it to.

    A document's set holds its distinct runs of `size` words (A-Z as a-z); with fewer words, all of
    them as one. Two documents are linked if the shingles in both are at least 80 % of those in
    either. No link between different texts is missed, and no pairs are made within a crowd:

    1. Equal sets become one. The others are cut into segments by hashing; similar ones share a
       segment, and every pair with a shared segment that few sets hold is compared in full.
    2. The sets behind a crowded segment are compared with the one among them that holds most
       crowded segments. Sets linked to it are in its component.
    3. The rest are searched by their least crowded segments, allowing for one token more or less
       in as many of them as it takes. Sets with too few such segments are compared with the whole
       crowd, in blocks.

    Returns `key`, n_shingles and component_id (the component's smallest key), one row per document
    row. Null and wordless texts have 0 shingles and a component of their own.
    """
    prints = materialized(_fingerprints(documents, key, text, size))
    firsts = materialized(prints.where("n > 0").groupBy("print").agg(F.min(key).alias("first")))
    shared = _keys(documents, text, size).repartition("key").sortWithinPartitions("key")
    shared = materialized(shared.mapInArrow(_share_keys, "a long, b long, key long, weight long"))
    enough = F.col("weight") * 2 >= SHARED
    pairs = shared.where("key is null").groupBy("a", "b").agg(F.sum("weight").alias("weight")).where(enough).select("a", "b")
    crowds = shared.where("key is not null").select("key", F.col("a").alias("print"), "weight").distinct()
    held = crowds.groupBy("print").agg(F.sum("weight").alias("weight")).where(enough)
    crowds = materialized(crowds.drop("weight").join(held, "print"))
    leader = crowds.groupBy("key").agg(F.max(F.struct("weight", "print")).alias("leader"))
    led = crowds.join(leader, "key").select(F.col("leader.print").alias("a"), F.col("print").alias("b")).where("a != b")
    led = materialized(led.distinct())

    ends = pairs.unionByName(led)
    wanted = ends.select(F.explode(F.array("a", "b")).alias("print")).distinct().join(firsts, "print")
    sets = _sets(documents, wanted, key, text, size)
    links = materialized(_verified(ends.distinct(), sets))

    undecided = materialized(led.join(links, ["a", "b"], "left_anti").select(F.col("b").alias("print")).distinct())
    if undecided.take(1):
        crowd = materialized(sets.join(crowds.select("print").distinct(), "print", "left_semi"))
        met, left = _neighbours(undecided, crowd)
        links = links.unionByName(_verified(met, crowd)).unionByName(_searched(left, crowd))

    components = connected_components(links).join(firsts, F.col("record") == F.col("print"))
    lowest = components.groupBy("component").agg(F.min("first").alias("component_id"))
    named = components.join(lowest, "component").select("print", "component_id")
    named = firsts.join(named, "print", "left").select("print", F.coalesce("component_id", "first").alias("component_id"))
    own = F.when(F.col("n") == 0, F.col(key)).otherwise(F.col("component_id"))
    return prints.join(named, "print", "left").select(key, F.col("n").alias("n_shingles"), own.alias("component_id"))
