"""Near-duplicate classes of texts by ProbMinHash signatures.

Word shingles send out Poisson arrivals at the rate of their number in the text;
each register keeps the shingle that arrives first.  Two signatures agree in a
register with the probability Jaccard similarity of the texts' weighted shingles.
Arrivals stop once a text's registers can no longer change.  Bands of registers
propose candidates, and the exact weighted Jaccard similarity (the sum of the
smaller counts over that of the larger ones) decides.  It is never above the
probability Jaccard similarity, so signatures do not rule out similar texts.

Equal texts are one node from the start.  In a bucket of texts that share a
band, members are compared with one hub, not with each other, so a large group
costs a few comparisons per text.  The first hub is the text that shares most
bands with others.  Two similar texts that both differ from it must share some
of these differences; the texts it turns down are therefore grouped anew by
min-hashes of their differences, and compared with the hubs of these groups.
That settles most groups at a small cost.  Where texts of one bucket are still in
different classes, those that share one of their rarest shingles are compared;
two similar texts always do (prefix filtering).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.llm.hashing import mix, shingle_hashes, text_blocks, uniform, word_hashes
from riskbook.session import cut_lineage

_STEP = np.uint64(0xD1342543DE82EF95)
DIFFERENCE_KEYS = 12
FEW_LINKS = 100_000  # that one task follows within a second, in about 10 MB


def prob_minhash(shingles: np.ndarray, offsets: np.ndarray, registers: int) -> np.ndarray:
    """ProbMinHash signatures (texts x registers) of shingles.

    A shingle that occurs w times sends arrivals at rate w.  Texts without
    shingles get zeros.
    """
    n_texts = len(offsets) - 1
    signature = np.zeros((n_texts, registers), np.uint64)
    text = np.repeat(np.arange(n_texts), np.diff(offsets))
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    first = np.flatnonzero(new)
    weight = np.diff(np.append(first, len(text))).astype(np.float64)
    text, shingles = text[first], shingles[first]
    total = np.bincount(text, weight, n_texts)
    # By this time all registers of a text are taken with high probability.
    horizon = registers * (np.log(registers) + 3) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        alive = np.flatnonzero(todo[text])
        owner, source, rate = text[alive], shingles[alive], weight[alive]
        state, time = source.copy(), np.zeros(len(alive))
        slots, times, sources = [], [], []
        while len(owner):
            state = mix(state + _STEP)
            time = time - np.log(uniform(state)) / rate
            keep = time <= horizon[owner]  # later arrivals cannot enter a full signature
            owner, source, rate, state, time = owner[keep], source[keep], rate[keep], state[keep], time[keep]
            register = (mix(state ^ _STEP) % np.uint64(registers)).astype(np.int64)
            slots.append(owner * registers + register)
            times.append(time)
            sources.append(source)
        slot, time, source = np.concatenate(slots), np.concatenate(times), np.concatenate(sources)
        earliest = np.full(n_texts * registers, np.inf)
        np.minimum.at(earliest, slot, time)
        hit = time == earliest[slot]
        signature.reshape(-1)[slot[hit]] = source[hit]
        full = np.isfinite(earliest.reshape(n_texts, registers)).all(axis=1)
        todo &= ~full
        horizon = np.where(todo, horizon * 2, horizon)
    return signature


def _signer(shingle: int, bands: int, rows: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factors = mix(np.arange(1, rows + 1, dtype=np.uint64))
        for batch in batches:
            texts = batch.pop("text").fillna("").tolist()
            for part in text_blocks(texts):
                shingles, offsets = shingle_hashes(*word_hashes(texts[part]), shingle)
                registers = prob_minhash(shingles, offsets, bands * rows)
                grouped = registers.reshape(len(registers), bands, rows)
                keys = mix((grouped * factors).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
                has_words = np.diff(offsets) > 0
                out = batch.iloc[part].copy()
                out["bands"] = [k if ok else None for k, ok in zip(keys.view(np.int64), has_words, strict=True)]
                # One byte a register is enough to estimate a similarity.
                out["sketch"] = [s.tobytes() for s in registers.astype(np.uint8)]
                yield out
    return sign


def counted_shingles(text: str, size: int) -> np.ndarray:
    """The text's shingles in order of their hashes; the second, third, ... of
    equal ones are hashed with their number.  The Jaccard similarity of two such
    sets is that of the shingles' counts."""
    shingles = np.sort(shingle_hashes(*word_hashes([text]), size)[0])
    first = np.searchsorted(shingles, shingles)
    return np.sort(mix(shingles + (np.arange(len(shingles)) - first).astype(np.uint64) * _STEP))


def _comparer(shingle: int, threshold: float):
    """Compare texts with their hubs exactly.  A text that is not similar gets
    min-hashes of the shingles in which it and the hub differ."""
    salts = mix(np.arange(1, DIFFERENCE_KEYS + 1, dtype=np.uint64))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, hub_set = None, None
        for batch in batches:
            similar, differences = [], []
            for text, hub_text, hub in zip(batch["text"], batch["hub_text"], batch["hub"], strict=True):
                if hub != last:
                    last, hub_set = hub, counted_shingles(hub_text, shingle)
                own = counted_shingles(text, shingle)
                both = np.concatenate([own, hub_set])
                both.sort()
                twice = both[1:] == both[:-1]
                shared = int(twice.sum())
                similar.append(shared >= threshold * (len(both) - shared))
                if similar[-1]:
                    differences.append(None)
                else:
                    once = both[~(np.append(twice, False) | np.append(False, twice))]
                    least = np.array([mix(once ^ salt).min() for salt in salts])
                    differences.append(mix(least + salts * np.uint64(hub + 1)).view(np.int64))
            yield batch[["node", "hub"]].assign(similar=similar, differences=differences)
    return compare


def _compared(pairs: DataFrame, texts: DataFrame, shingle: int, threshold: float) -> DataFrame:
    hubs = texts.select(F.col("node").alias("hub"), F.col("text").alias("hub_text"))
    return (
        pairs.join(texts, "node").join(hubs, "hub")
        .select("node", "hub", "text", "hub_text")
        .mapInPandas(_comparer(shingle, threshold), "node long, hub long, similar boolean, differences array<long>")
    )


def _smallest_names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each class (a) with the smallest name among all that the edges join to it;
    every edge is there in both directions."""
    edges = pd.concat(batches)[["a", "b"]].to_numpy(np.int64)
    classes, ends = np.unique(edges, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    name, before = np.arange(len(classes)), None
    while before is None or (name != before).any():
        before, name = name, name.copy()
        np.minimum.at(name, before[a], before[b])
        name = name[name]
    yield pd.DataFrame({"a": classes, "name": classes[name]})


def connect(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the classes that ``links`` (node, hub) join.

    ``labels`` holds (node, label); a class is named by its smallest node.
    A step gives each class the smallest name among its neighbours and itself
    and then that class's own new name, so chains shrink by more than half;
    names only fall, and an unchanged sum ends the loop.  Few links are followed in
    one task, which spares the joins of every step and their sort buffers.
    """
    edges = (
        links.join(labels, "node").withColumnRenamed("label", "a").drop("node")
        .join(labels.withColumnRenamed("node", "hub"), "hub").withColumnRenamed("label", "b").drop("hub")
        .where("a <> b")
    )
    edges = cut_lineage(edges.union(edges.select("b", "a")).distinct())
    count = edges.count()
    if not count:
        return labels
    if count <= FEW_LINKS:
        names = edges.coalesce(1).mapInPandas(_smallest_names, "a long, name long")
    else:
        names = _followed(edges)
    return cut_lineage(
        labels.join(names.withColumnRenamed("a", "label"), "label", "left")
        .select("node", F.coalesce("name", "label").alias("label"))
    )


def _followed(edges: DataFrame) -> DataFrame:
    """The same names as by _smallest_names, for any number of edges."""
    names, before = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("name")), None
    while True:
        for _ in range(2):
            offers = edges.join(names.withColumnRenamed("a", "b"), "b").select("a", "name")
            names = names.union(offers).groupBy("a").agg(F.min("name").alias("name"))
            names = names.join(names.select(F.col("a").alias("name"), F.col("name").alias("next")), "name").select(
                "a", F.col("next").alias("name"))
        names = cut_lineage(names)
        total = names.agg(F.sum(F.col("name").cast("decimal(30,0)"))).first()[0]
        if total == before:
            return names
        before = total


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 5,
                           threshold: float = 0.8, bands: int = 20, rows: int = 5, hub_rounds: int = 3) -> DataFrame:
    """One row per distinct text: its key (k1, k2), class_id, first_id, copies.

    ``first_id`` is the smallest id that has the text, ``copies`` its number of
    rows, and ``class_id`` the smallest ``first_id`` of the class.  Texts are in
    one class when a chain of pairs joins them whose shingles, with their counts,
    have a Jaccard similarity of ``threshold`` or more.

    Null texts count as empty; texts without words are similar only to equal
    texts.  Texts under ``shingle`` words are one shingle.  Repeated rows fall
    together as equal texts; a null id ranks after all others.  An empty table
    gives no rows.  Other columns are not read.
    """
    keyed = text_keys(docs, text_col).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), "k1", "k2")
    signed = keyed.mapInPandas(
        _signer(shingle, bands, rows),
        f"id {keyed.schema['id'].dataType.simpleString()}, k1 long, k2 long, bands array<long>, sketch binary",
    )
    nodes = cut_lineage(
        signed.groupBy("k1", "k2")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
             F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    entries = cut_lineage(entries.join(crowded, "bucket"))
    # A text that shares bands with many others lies in the middle of its group.
    central = entries.groupBy("node").agg(F.sum("n").alias("mates"))
    entries = cut_lineage(entries.drop("n").join(central, "node"))
    labels = nodes.select("node", F.col("node").alias("label"))
    members = cut_lineage(nodes.join(entries.select("node").distinct(), "node", "left_semi")
                          .select("node", "k1", "k2", "sketch"))
    texts = cut_lineage(  # any one of the equal texts
        keyed.select("k1", "k2", "text").join(members.select("node", "k1", "k2"), ["k1", "k2"])
        .groupBy("node").agg(F.first("text").alias("text"))
    )
    banded = entries
    for turn in range(hub_rounds):
        apart = entries.join(labels, "node")
        rank = F.xxhash64(F.lit(turn), "node") if turn else F.col("mates")
        mixed = apart.groupBy("bucket").agg(
            F.min("label").alias("low"), F.max("label").alias("high"),
            F.max(F.struct(rank.alias("rank"), "node", "label")).alias("h"),
        ).where("low <> high")
        hubs = mixed.select("bucket", F.col("h.node").alias("hub"), F.col("h.label").alias("hub_label"),
                            F.col("h.rank").alias("rank"))
        pairs = apart.join(hubs, "bucket").where("label <> hub_label")
        if not turn:  # one hub a text suffices for most; the others get more
            pairs = pairs.groupBy("node").agg(F.max_by("hub", F.struct("rank", "hub")).alias("hub"))
        pairs = cut_lineage(pairs.select("node", "hub").distinct())
        if pairs.isEmpty():
            break  # no bucket holds more than one class
        likely = _likely(pairs, members, bands * rows, threshold) if turn else pairs
        compared = cut_lineage(_compared(likely, texts, shingle, threshold))
        labels = connect(labels, compared.where("similar").select("node", "hub"))
        _free_files(docs)
        if not turn:
            entries = cut_lineage(entries.union(
                compared.select(F.explode("differences").alias("bucket"), "node").join(central, "node")
                .select(*entries.columns)))
    _free_files(docs)
    labels = connect(labels, _remaining_links(banded, labels, texts, shingle, threshold))
    classed = nodes.join(labels, "node").select("k1", "k2", "first_id", "copies", "label")
    names = classed.groupBy("label").agg(F.min("first_id").alias("class_id"), F.min(F.struct(
        F.col("first_id").isNull().alias("no_id"), "first_id", "k1", "k2")).alias("keeper"))
    return classed.join(names, "label").select(
        "k1", "k2", "first_id", "copies", "class_id",
        ((F.col("k1") == F.col("keeper.k1")) & (F.col("k2") == F.col("keeper.k2"))).alias("keeps"),
    )


def _free_files(docs: DataFrame) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored: it
    does so when their plans are collected, which a large driver puts off."""
    docs.sparkSession.sparkContext._jvm.System.gc()


def _remaining_links(entries: DataFrame, labels: DataFrame, texts: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """Links (node, hub) between all similar texts of different classes, among
    the texts that share a bucket with another class."""
    apart = entries.select("node", "bucket").join(labels, "node")
    mixed = apart.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    wanted = apart.join(mixed, "bucket", "left_semi").select("node").distinct()
    pairs = cut_lineage(_rare_pairs(texts.join(wanted, "node", "left_semi"), labels, shingle, threshold))
    return cut_lineage(_compared(pairs, texts, shingle, threshold).where("similar").select("node", "hub"))


def _rare_pairs(texts: DataFrame, labels: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """Pairs (node, hub) of different classes, among them all that are similar.

    Each text's shingles are put in one order, the rarest first.  The first one
    that two texts share bounds what they can share: the ``rest`` of either text
    from there on.  So only a text's rarest shingles can begin a similar pair,
    each with texts up to a size, its ``reach``.  What a whole group has in common
    comes late in the order and pairs nobody.
    """
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_blocks(batch["text"].tolist()):
                own = [counted_shingles(text, shingle).view(np.int64) for text in batch["text"].iloc[part]]
                yield pd.DataFrame({"node": batch["node"].iloc[part].to_numpy(), "size": [len(s) for s in own], "shingles": own})

    sets = cut_lineage(texts.select("node", "text").mapInPandas(split, "node long, size long, shingles array<long>"))
    held = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rest = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "shingle"))
    slack = 1e-6  # for rounding
    first = cut_lineage(
        held.join(common, "shingle").withColumn("rest", rest)
        .withColumn("reach", F.col("rest") * ((1 + threshold) / threshold) - F.col("size") + slack)
        .where(F.col("reach") >= F.col("size") * threshold)
        .join(labels, "node").select("node", "label", "shingle", "size", "reach")
    )

    def band(size):  # sizes within 5 %
        return F.floor(F.log(F.greatest(size, F.lit(1.0))) / np.log(1.05))

    # The shorter text of a pair is in the band of its size, the longer one in all bands of its partners.
    short = first.where("reach >= size").withColumn("band", band(F.col("size") + slack))
    long = first.withColumn("band", F.explode(F.sequence(
        band(F.col("size") * threshold - slack), band(F.least("reach", F.col("size") + 2 * slack)))))
    # Texts of the class that most of them belong to do not meet each other.
    most = cut_lineage(short.groupBy("shingle", "band").agg(F.mode("label", True).alias("most")))
    short = short.join(most, ["shingle", "band"]).withColumn("of_most", F.expr("label = most"))
    long = long.join(most, ["shingle", "band"]).withColumn(
        "of_most", F.explode(F.expr("if(label = most, array(false), array(false, true))")))
    keys = ["shingle", "band", "of_most"]
    short = short.select(*keys, *(F.col(c).alias(f"short_{c}") for c in ("node", "label", "size", "reach")))
    return (
        short.join(long, keys)
        .where("label <> short_label and short_size <= size and size <= short_reach and short_size <= reach")
        .select(F.least("node", "short_node").alias("node"), F.greatest("node", "short_node").alias("hub")).distinct()
    )


def _least_agreement(registers: int, threshold: float) -> float:
    """Registers in which similar texts agree at least: five standard errors
    below the threshold."""
    return registers * threshold - 5 * np.sqrt(registers * threshold * (1 - threshold))


def _likely(pairs: DataFrame, members: DataFrame, registers: int, threshold: float) -> DataFrame:
    """Leave out pairs whose signatures rule the similarity out."""
    least = _least_agreement(registers, threshold)

    def agree(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(len(batch), -1) for c in ("sketch", "other"))
                yield batch.loc[(a == b).sum(axis=1) >= least, ["node", "hub"]]

    sketches = members.select("node", "sketch")
    others = members.select(F.col("node").alias("hub"), F.col("sketch").alias("other"))
    return pairs.join(sketches, "node").join(others, "hub").mapInPandas(agree, "node long, hub long")


def text_keys(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with k1 and k2, 128 bits that name the text (null: empty)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumns({"k1": F.xxhash64(text), "k2": F.xxhash64(F.lit(1), text)})


def class_members(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document: its id, class_id and the number of rows with its text."""
    classes = near_duplicate_classes(docs, id_col, text_col, **options)
    return text_keys(docs, text_col).select(id_col, "k1", "k2").join(
        classes.select("k1", "k2", "class_id", "copies"), ["k1", "k2"]).select(id_col, "class_id", "copies")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate class: that
    with the smallest id.  Columns stay as they are; of rows that share both id
    and text, any one stays."""
    keepers = near_duplicate_classes(docs, id_col, text_col, **options).where("keeps").select(
        F.col("k1").alias("_k1"), F.col("k2").alias("_k2"), F.col("first_id").alias("_id"), F.col("copies").alias("_n"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = docs.withColumns({"_h1": F.xxhash64(text), "_h2": F.xxhash64(F.lit(1), text)}).join(
        keepers, (F.col("_h1") == F.col("_k1")) & (F.col("_h2") == F.col("_k2")) & F.col(id_col).eqNullSafe(F.col("_id")))
    single, repeated = kept.where("_n = 1"), kept.where("_n > 1").dropDuplicates(["_h1", "_h2"])
    return single.union(repeated).select(*docs.columns)
