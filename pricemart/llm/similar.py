"""Group documents whose sets of word n-grams have a high Jaccard similarity.

The overlap counts of all documents are the product of the document by
n-gram incidence matrix with its transpose. Only few of its entries matter,
and blocks of the matrix tell which: two documents within the similarity may
differ in so many n-grams at most, a number that follows from their sizes.
With the n-grams dealt by hash into more blocks than that, the two rows agree
in at least one whole block. Frequent n-grams do no harm, since a block agrees
only if everything in it does.

Rows may agree in one block by chance, for instance where they share a passage.
So a sketch of each row, one byte for each of its blocks, is compared next: the
number of blocks in which two rows differ is at most that of n-grams. What is
left within that bound is multiplied, all else is discarded unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm import exchange, hashing
from pricemart.operators.components import connected_components
from pricemart.session import ensure_checkpoint_dir

_SETS = "doc_id long, n_shingles long, level long, set_a long, set_b long, sketch binary, sketch_up binary"
_SENT = "bucket int, n int, keys binary, docs binary"
_LINKS = "a long, b long"
#: A strip of the incidence matrix holds at most about this many n-grams and documents.
_STRIP_SHINGLES, _STRIP_DOCS = 2_000_000, 2_048
#: The same for the comparison of sketches, which are smaller.
_SKETCH_SHINGLES, _SKETCH_DOCS = 50_000_000, 4_096
#: Rows whose sketches are compared with all others byte by byte; fewer rows are compared in one go.
_COMPARED = 128
#: Small parts that share a call hold about this many n-grams together.
_BATCH_SHINGLES, _BATCH_SKETCHES = 50_000, 500_000
#: N-grams whose columns are multiplied at once.
_COLUMNS = 4_096
#: A column counts as dense if more than one row in so many holds it; pairs of other columns counted at once.
_DENSE, _PAIRS = 12, 2_000_000
#: A document is one node per size level, named by its identifier with the level in so many low bits.
_LEVEL_BITS = 12
#: Links between documents that one task reduces to a forest.
_TASK_LINKS = 1_000_000
#: Blocks with so few n-grams or fewer may agree by chance and are used only where they are needed.
_WEAK_BLOCK = 8


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` or more.

    Words are runs without white space, with A-Z in lower case. A document's
    set holds its distinct shingles of ``words`` words, or its whole sequence
    if that is shorter; without words the set is empty and links with nothing.
    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest identifier reachable by links. Rows that
    share an identifier count as linked. A row with a null identifier stands
    alone and its component is null. Other columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    size = exchange.text_bytes(docs, text)
    sets = rows.mapInArrow(_describe(words, percent), _SETS).checkpoint()
    classes = sets.where("doc_id is not null and n_shingles > 0").groupBy("n_shingles", "set_a", "set_b")
    copies = sets.join(classes.agg(F.min("doc_id").alias("first")), ["n_shingles", "set_a", "set_b"]).select("doc_id", "first", "n_shingles", "level")
    bits = exchange.bucket_bits(size / 6 * (100 - percent) / 50)
    sent = rows.where("doc_id is not null").mapInArrow(_block_keys(words, percent, bits), _SENT)
    alike = sent.groupBy("bucket").applyInArrow(_agreeing, _LINKS)
    placed = copies.withColumn("up", F.explode(F.array(F.lit(0), F.lit(1))))
    node = F.shiftleft("doc_id", _LEVEL_BITS).bitwiseOR(F.col("level") + F.col("up"))
    placed = placed.select(node.alias("node"), F.col("first").alias("doc_id"), "n_shingles", "up")
    clusters = _joined(alike).join(placed, "node").select("doc_id", F.col("component").alias("part"), "n_shingles", "up").distinct()
    clusters = _closer(clusters, sets, percent)
    links = _links(rows, clusters, words, percent)
    same = copies.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
    found = _joined(links.unionByName(same)).withColumnRenamed("node", "doc_id")
    return sets.join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _closer(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The clusters that are left when only rows with close sketches count as connected."""
    level = F.col("part").bitwiseAND((1 << _LEVEL_BITS) - 1)
    clusters = clusters.withColumn("node", F.shiftleft("doc_id", _LEVEL_BITS).bitwiseOR(level)).checkpoint()
    sketch = F.when(F.col("up") == 0, F.col("sketch")).otherwise(F.col("sketch_up")).alias("sketch")
    pairs = _paired_strips(clusters, "node", _SKETCH_SHINGLES, _SKETCH_DOCS, _BATCH_SKETCHES)
    rows = clusters.select("node", "doc_id", "n_shingles", "up").distinct().join(sets, ["doc_id", "n_shingles"]).select("node", sketch)
    close = rows.join(pairs, "node").groupBy("batch", "x", "y").applyInArrow(_compare(percent), _LINKS)
    return _joined(close).join(clusters.drop("part"), "node").select("doc_id", F.col("component").alias("part"), "n_shingles", "up")


def _paired_strips(clusters: DataFrame, row: str, shingles: int, docs: int, batch_shingles: int) -> DataFrame:
    """Each ``row`` of the clusters with the pairs of strips in which it is compared.

    A large cluster is cut into strips of so many n-grams and documents, and
    each pair of strips has a call to itself; small clusters share one. A
    cluster of the lower level alone is left out: the same documents meet as
    the upper level of another.
    """
    strips = F.ceil(F.greatest(F.sum("n_shingles") / shingles, F.count("*") / docs)).cast("int").alias("strips")
    total = clusters.agg(F.sum("n_shingles")).first()[0] or 0
    used = clusters.groupBy("part").agg(strips, F.min("up").alias("least")).where("least = 0").drop("least")
    places = clusters.join(used, "part")
    places = places.withColumns({"strip": F.pmod(F.xxhash64("doc_id"), "strips").cast("int"), "other": F.explode(F.sequence(F.lit(0), F.col("strips") - 1))})
    batch = F.when(F.col("strips") == 1, F.pmod(F.xxhash64("part"), F.lit(1 + total // batch_shingles))).otherwise(F.col("part"))
    return places.select(row, "part", batch.alias("batch"), F.least("strip", "other").alias("x"), F.greatest("strip", "other").alias("y"))


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("node", "ascending")])
        part, node, sketch = table["part"].to_numpy(), table["node"].to_numpy(), table["sketch"].to_pylist()
        level = part & ((1 << _LEVEL_BITS) - 1)
        differ = size_levels(percent, 1, int(level.max(initial=0)) + 2)[1]
        found = [(node[:0], node[:0])]
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                first = reached(close_sketches(sketch[a:b], int(differ[level[a]])))
                joined = np.flatnonzero(first != np.arange(b - a))
                found.append((node[a + joined], node[a + first[joined]]))
        return pa.table([np.concatenate(x) for x in zip(*found)], names=["a", "b"])

    return compare


def close_sketches(sketches: list[bytes], differ: int) -> np.ndarray:
    """Which of the sketches, all of one length, differ in ``differ`` bytes at most."""
    rows = np.frombuffer(b"".join(sketches), dtype=np.uint8).reshape(len(sketches), -1)
    close = np.zeros((len(rows), len(rows)), dtype=bool)
    columns = np.ascontiguousarray(rows.T)
    for at in range(0, len(rows), _COMPARED):
        apart = np.zeros((len(rows[at : at + _COMPARED]), len(rows) - at), dtype=np.uint32)
        if len(rows) < _COMPARED:
            apart += np.count_nonzero(rows[:, None] != rows, axis=2).astype(np.uint32)
        else:
            for column in columns:
                apart += column[at : at + _COMPARED, None] != column[at:]
        close[at : at + _COMPARED, at:] = apart <= differ
    return close | close.T


def _joined(links: DataFrame) -> DataFrame:
    """Connected components, after each task has reduced its share of the links to a forest.

    A forest has fewer links than documents and joins the same ones, so the
    passes over all links start with little and have short ways to go.
    """
    links = links.checkpoint()
    shares = 1 + links.count() // _TASK_LINKS
    return connected_components(links.coalesce(shares).mapInArrow(_forests, _LINKS))


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ends = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
    if ends:
        yield pa.RecordBatch.from_arrays([*map(pa.array, forest(*map(np.concatenate, zip(*ends))))], names=["a", "b"])


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what ``a`` and ``b`` join: each node with the smallest one it reaches."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    root = np.arange(len(nodes))
    while len(apart := np.flatnonzero(root[a] != root[b])):
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    hung = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[hung], nodes[root[hung]]


def _links(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within clusters of documents, enough to join every component.

    A cluster holds documents of two neighbouring size levels whose sketches
    connect them. Its rows of the incidence matrix are multiplied with each other.
    """
    places = _paired_strips(clusters.checkpoint(), "doc_id", _STRIP_SHINGLES, _STRIP_DOCS, _BATCH_SHINGLES)
    # Texts travel, not their n-grams, which are twice as large and do not compress.
    return docs.join(places, "doc_id").groupBy("batch", "x", "y").applyInArrow(_multiply(words, percent), _LINKS)


def _multiply(words: int, percent: int):
    def multiply(table: pa.Table) -> pa.Table:
        table = table.select(["part", "doc_id", "text"]).sort_by([("part", "ascending"), ("doc_id", "ascending")])
        cluster, docs = table["part"].to_numpy(), table["doc_id"].to_numpy()
        sets = [s for _, run in _sets(table["doc_id"], table["text"], words) for s in run]
        found = []
        cuts = [0, *(np.flatnonzero(np.diff(cluster)) + 1).tolist(), len(docs)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                sizes = np.fromiter(map(len, sets[a:b]), dtype=np.int64, count=b - a)
                first = linked(sizes, np.concatenate(sets[a:b]), percent)
                joined = np.flatnonzero(first != np.arange(b - a))
                found.append((docs[a + joined], docs[a + first[joined]]))
        pairs = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 2
        return pa.table(pairs, names=["a", "b"])

    return multiply


def linked(sizes: np.ndarray, grams: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one that it reaches by links, from the overlaps of all."""
    _, column, held = np.unique(grams, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    shared = held > 1
    used = shared[column]
    column, row = (np.cumsum(shared) - 1)[column[used]], row[used]
    order = np.argsort(column, kind="stable")
    row = row[order]
    both = _overlaps(row, held[shared], len(sizes))
    sizes = sizes.astype(np.int32)
    close = (both > 0) & (both * 100 >= (sizes[:, None] + sizes - both) * percent)
    np.fill_diagonal(close, True)
    return reached(close)


def reached(close: np.ndarray) -> np.ndarray:
    """For each row the first one that it reaches through close ones; every row is close to itself."""
    first = np.arange(len(close), dtype=np.int32)
    while True:
        nearer = np.where(close, first, np.int32(len(close))).min(axis=1)
        if (nearer == first).all():
            return first
        first = nearer


def _overlaps(row: np.ndarray, held: np.ndarray, n: int) -> np.ndarray:
    """How many columns each two of ``n`` rows share.

    ``row`` lists the rows of each column in order, ``held`` how many there are.
    Columns that few rows hold count pair by pair, the others as dense strips.
    """
    begins, sparse = np.cumsum(held) - held, np.zeros(n * n, dtype=np.int32)
    dense = held > max(n // _DENSE, 8)
    for count in np.unique(held[~dense]).tolist():
        first, second = np.triu_indices(count, 1)
        columns = begins[held == count]
        step = max(_PAIRS // len(first), 1)
        for at in range(0, len(columns), step):
            rows = row[columns[at : at + step, None] + np.arange(count)]
            np.add.at(sparse, (rows[:, first] * n + rows[:, second]).ravel(), 1)
    sparse = sparse.reshape(n, n)
    both = sparse + sparse.T
    begins, held = begins[dense], held[dense]
    for at in range(0, len(held), _COLUMNS):
        some = held[at : at + _COLUMNS]
        strip = np.zeros((n, len(some)), dtype=np.float32)
        places = np.repeat(begins[at : at + _COLUMNS] - np.cumsum(some) + some, some) + np.arange(some.sum())
        strip[row[places], np.repeat(np.arange(len(some)), some)] = 1
        both += (strip @ strip.T).astype(np.int32)
    return both


def _sets(ids: pa.Array | pa.ChunkedArray, texts: pa.Array | pa.ChunkedArray, words: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Identifiers and sorted distinct shingle hashes, run by run."""
    ids, texts = ids.to_pylist(), [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    for a, b in hashing.runs(texts):
        found, first = hashing.words(texts[a:b], lower=True)
        hashes, at = hashing.phrase_hashes(found, first, words)
        cuts = np.searchsorted(at, first)
        sums = hashing.running_sums(found)
        short = hashing.span_hashes(sums, first[:-1], first[1:])
        sets = []
        for i, n in enumerate(np.diff(first).tolist()):
            sets.append(np.unique(hashes[cuts[i] : cuts[i + 1]]) if n >= words else short[i : i + bool(n)])
        yield ids[a:b], sets


def _fingerprints(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each set."""
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    ends = np.cumsum(sizes)
    together = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    out = []
    for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
        sums = np.append(np.uint64(0), np.cumsum(hashing.mix(together ^ np.uint64(salt)), dtype=np.uint64))
        out.append((sums[ends] - sums[ends - sizes]).view(np.int64))
    return out[0], out[1]


def _describe(words: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = exchange.arrow_schema(_SETS)
        for batch in batches:
            for ids, sets in _sets(batch.column(0), batch.column(1), words):
                sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
                level = size_level(sizes, size_levels(percent, int(sizes.max(initial=1)))[0])
                columns = [pa.array(ids, pa.int64()), *map(pa.array, (sizes, level)), *map(pa.array, _fingerprints(sets))]
                columns += [pa.array(block_sketches(sets, level + up, percent), pa.binary()) for up in (0, 1)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return describe


def block_sketches(sets: list[np.ndarray], level: np.ndarray, percent: int) -> list[bytes]:
    """One byte for each block of each set, which differs only if the block does.

    Half as many blocks again as similar sets of the level may differ in leave
    no doubt about sets that share little.
    """
    differ = size_levels(percent, 1, int(level.max(initial=0)) + 2)[1][level]
    count = np.where(differ > 0, differ + differ // 2 + 4, 0)
    ends = np.cumsum(count)
    bytes_ = np.zeros(int(count.sum()), dtype=np.uint8)
    grams = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), np.fromiter(map(len, sets), dtype=np.int64, count=len(sets)))
    used = count[owner] > 0
    grams, owner = grams[used], owner[used]
    # The sets are sorted, so the n-grams of a block are neighbours.
    place = (ends - count)[owner] + ((grams >> np.uint64(32)) * count[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    new = np.flatnonzero(np.diff(place, prepend=-1))
    if len(new):
        sums = hashing.mix(np.add.reduceat(hashing.mix(grams ^ np.uint64(0x9E3779B97F4A7C15)), new))
        bytes_[place[new]] = (sums % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    data = bytes_.tobytes()
    return [data[end - n : end] for end, n in zip(ends.tolist(), count.tolist())]


def size_levels(percent: int, largest: int, levels: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Levels of set sizes such that similar sets lie in the same or in neighbouring levels.

    Returns where each level begins, the most n-grams in which two similar
    sets may differ whose larger one lies in the level, and the number of
    blocks: one more than that, and some spare ones, because a block that is
    empty in both sets agrees without meaning anything. They cover sets of the
    ``largest`` size and at least so many ``levels``.
    """
    begins = [1, 2]
    while begins[-1] <= largest or len(begins) < levels:
        begins.append(max(begins[-1] + 1, (begins[-1] - 1) * 100 // percent + 1))
    begins = np.array(begins, dtype=np.int64)
    differ = 2 * (np.append(begins[1:], begins[-1] * 2) - 1) * (100 - percent) // (100 + percent)
    return begins, differ, np.where(differ > 0, differ + 3 + differ // 6, 0)


def size_level(sizes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    return np.searchsorted(begins, sizes, side="right") - 1


def block_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the blocks of each set, the number of the set they belong to and their size level.

    Two similar sets agree in more blocks than the spare ones. So a set may
    leave out as many as those, and leaves out the smallest, which frequent
    n-grams would fill alike in many sets: all blocks up to some size, so that
    the set that leaves out less still has what the other keeps. A set with more
    empty blocks than that adds the n-grams of which it must share one with
    any similar set: two such sets always meet there, if not in a block.
    """
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    begins, differ, blocks = size_levels(percent, int(sizes.max(initial=1)) * 2)
    level = size_level(sizes, begins)
    grams = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    contents = hashing.mix(grams ^ np.uint64(0x2545F4914F6CDD1D))
    keys, owners, levels = [], [], []
    for up in (0, 1):
        at = level + up
        count = np.where(sizes > 0, blocks[at], 0)
        used = count[owner] > 0
        who = owner[used]
        block = ((grams[used] >> np.uint64(32)) * count[who].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        place = who * (int(count.max(initial=0)) + 1) + block
        new = np.flatnonzero(np.diff(place, prepend=-1))
        if not len(new):
            continue
        names = (at[who[new]] << 32 | block[new]).astype(np.uint64)
        found = hashing.mix(np.add.reduceat(contents[used], new) ^ hashing.mix(names + np.uint64(1)))
        held, spare = np.diff(new, append=len(place)), blocks[at] - differ[at] - 1
        filled = np.bincount(who[new], minlength=len(sets))
        small, weak = count - filled, np.zeros(len(sets), dtype=np.int64)
        for n in range(1, _WEAK_BLOCK + 1):
            small = small + np.bincount(who[new][held == n], minlength=len(sets))
            weak[small <= spare] = n
        kept = held > weak[who[new]]
        keys.append(found[kept])
        owners.append(who[new][kept])
        levels.append(at[owners[-1]])
        for i in np.flatnonzero((count > 0) & (count - filled > spare)):
            shared = sets[i][: len(sets[i]) * (100 - percent) // 100 + 1]
            keys.append(hashing.mix(shared ^ np.uint64(int(at[i]) + 1)))
            owners.append(np.full(len(shared), i))
            levels.append(at[owners[-1]])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(levels)


def _block_keys(words: int, percent: int, bits: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = exchange.arrow_schema(_SENT)
        for batch in batches:
            seen: set[tuple] = set()
            keys, docs = [], []
            for ids, sets in _sets(batch.column(0), batch.column(1), words):
                marks = list(zip(*(f.tolist() for f in _fingerprints(sets))))
                new = [i for i, mark in enumerate(marks) if len(sets[i]) and mark not in seen and not seen.add(mark)]
                found, owner, level = block_keys([sets[i] for i in new], percent)
                keys.append(found)
                docs.append(np.array([ids[i] for i in new], dtype=np.int64)[owner] << _LEVEL_BITS | level)
            if keys:
                keys, docs = np.concatenate(keys), np.concatenate(docs)
                rows = [(bucket, len(i), exchange.pack_keys(keys[i]), exchange.pack(docs[i])) for bucket, i in exchange.by_bucket(keys, bits)]
                yield from exchange.to_table(rows, schema).to_batches()

    return send


def _agreeing(table: pa.Table) -> pa.Table:
    """Links that join the documents which agree in a block."""
    keys = np.concatenate([exchange.unpack_keys(k) for k in table["keys"].to_pylist()])
    docs = np.concatenate([exchange.unpack(d, n) for d, n in zip(table["docs"].to_pylist(), table["n"].to_pylist())])
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    return pa.table([*map(pa.array, forest(docs[order[same]], docs[order[same + 1]]))], names=["a", "b"])
