"""Near-duplicate documents by MinHash bands, odd sketches and exact verification.

1. Every text becomes a set of word shingles.  Documents with equal sets form a class, and only the
   class's smallest document goes on.
2. MinHash bands put similar documents into common buckets.  Each member of a bucket is paired with a
   few hubs of it, never with all others, so a bucket of any size gives pairs in proportion to its rows.
3. Odd sketches, parity bitmaps of the MinHash samples, estimate each pair's similarity from the bits in
   which they differ; pairs that are clearly too different end here.
4. The others are confirmed on the full sets, best estimates first.  Once a document is linked, its pairs
   within the same component need no check.
5. Some buckets still hold several components: a document may be like a few members and unlike every
   hub.  All documents outside the largest component of such a bucket form a family with that component and
   are compared with the whole family, in blocks: sketches first, then the full sets of pairs that look
   alike and are still apart.  Blocks return links, at most one for each component they join, and never
   pairs.  A link can then be missed only by chance: at a similarity of exactly 0.75, about 5 pairs in a
   million share no bucket and 2 in 10,000 have too low an estimate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutriframe.llm.components import connected_components
from nutriframe.llm.text_batches import text_slices
from nutriframe.llm.word_hashes import hash_words, mix, shingle_hashes
from nutriframe.session import dimension, materialize

_SAMPLES, _BANDS, _ROWS, _BITS = 512, 32, 4, 1024
#: Estimated similarity may fall short of the true one by 3.5 standard deviations.  At a similarity of 0.75
#: the samples vary, and so do the bits on which the half of them that differ fall.
_DIFFER = 2 * _SAMPLES * 0.25
_FOLDING = (_BITS / 4 * (np.exp(4 * _DIFFER / _BITS) - 1) - _DIFFER) / (2 * _SAMPLES) ** 2
_SLACK = 3.5 * float(0.75 * 0.25 / _SAMPLES + _FOLDING) ** 0.5
#: Hubs of each bucket, and how many pairs of a document each round checks (None: all that are still apart).
#: What these rounds leave apart is compared within families.
_HUBS, _ROUNDS = 1, (1, None)
_MEMBERS = 500
#: Documents on each side of a block of a family.
_BLOCK = 1024
_draw = np.random.default_rng(20)
_FACTORS = _draw.integers(0, 1 << 32, _SAMPLES, np.uint32) | np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, _SAMPLES, np.uint32)
SIGNATURE = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, sketch binary"


def _shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    for part in text_slices(texts):
        words, offsets = hash_words(part)
        for start, end in zip(offsets, offsets[1:]):
            yield np.unique(shingle_hashes(words[start:end], size))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the fixed hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(_SAMPLES, 0xFFFFFFFF, np.uint32)
    with np.errstate(over="ignore"):
        for i in range(0, len(values), 256):
            np.minimum(out, (values[i : i + 256, None] * _FACTORS + _SHIFTS).min(axis=0), out=out)
    return out


def odd_sketch(samples: np.ndarray) -> bytes:
    """Fold the numbered samples into a bitmap: each flips one bit, so equal samples of two sets cancel."""
    keyed = mix(samples.astype(np.uint64) | np.arange(len(samples), dtype=np.uint64) << np.uint64(32))
    flips = np.bincount((keyed % np.uint64(_BITS)).astype(np.int64), minlength=_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def sketch_similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity from the bits in which rows of sketch bytes differ."""
    differ = np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64)
    left = np.maximum(1 - 2 * differ / _BITS, 1 / _BITS)
    return 1 + _BITS / (4 * _SAMPLES) * np.log(left)


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """Set size, set digest, band hashes and odd sketch of every text."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
            for i in range(0, len(ids), 1000):
                rows = []
                for doc_id, shingles in zip(ids[i : i + 1000], _shingle_sets(texts[i : i + 1000], size), strict=True):
                    samples = minhash(shingles)
                    bands = mix(samples[: _BANDS * _ROWS].reshape(_BANDS, _ROWS).astype("<u4").view("<u8").astype(np.uint64))
                    with np.errstate(over="ignore"):
                        keys = mix(bands[:, 0] * np.uint64(3) + bands[:, 1] + np.arange(_BANDS, dtype=np.uint64)).view(np.int64)
                    digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                    rows.append((doc_id, len(shingles), digest, keys, odd_sketch(samples)))
                yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bands", "sketch"])

    return documents.select("doc_id", "text").where(F.col("doc_id").isNotNull()).mapInPandas(sign, SIGNATURE)


def _hub_pairs(originals: DataFrame, hubs: int, percent: int) -> DataFrame:
    """Pairs (a, b) of documents with a hub of a common bucket but another group, and their estimated similarity."""
    rows = originals.select(F.explode("bands").alias("bucket"), "doc_id", "group")
    # The smallest id after flipping random bits is a random member; flipping them back names it.
    masks = [F.xxhash64("bucket", F.lit(hubs + i)) for i in range(hubs)]
    picks = [F.min(F.col("doc_id").bitwiseXOR(mask)).alias(f"pick{i}") for i, mask in enumerate(masks)]
    mixed = rows.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), *picks).where("low != high")
    named = mixed.select("bucket", F.array_distinct(F.array(*[F.col(f"pick{i}").bitwiseXOR(mask) for i, mask in enumerate(masks)])).alias("hubs"))
    pairs = rows.join(named, "bucket").select(F.col("doc_id").alias("a"), F.explode("hubs").alias("b")).where("a != b").distinct()
    side = lambda name: originals.select(*[F.col(c).alias(name if c == "doc_id" else f"{c}_{name}") for c in ("doc_id", "group", "n_shingles", "sketch")])
    both = pairs.join(side("a"), "a").join(side("b"), "b").where("group_a != group_b")

    @F.pandas_udf("double")
    def estimate(one: pd.Series, other: pd.Series) -> pd.Series:
        table = lambda column: np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1)
        return pd.Series(sketch_similarity(table(one), table(other)) if len(one) else np.zeros(0))

    fits = 100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b")
    return both.where(fits).select("a", "b", estimate("sketch_a", "sketch_b").alias("estimate")).where(F.col("estimate") >= percent / 100 - _SLACK)


def _overlap(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sets, as sorted arrays, are similar enough."""
    common = int((one[np.minimum(np.searchsorted(one, other), len(one) - 1)] == other).sum())
    return 100 * common >= percent * (len(one) + len(other) - common)


class _Block:
    """Documents of a family that ask for their like, and the links found for them so far."""

    def __init__(self, percent: int):
        self.percent, self.ids, self.groups, self.sets, self.sketches, self.table, self.joined = percent, [], [], [], [], None, {}

    def _root(self, group: int) -> int:
        while (above := self.joined.get(group, group)) != group:
            group = above
        return group

    def ask(self, doc_id: int, group: int, sketch: bytes, shingles: bytes) -> None:
        self.ids.append(doc_id)
        self.groups.append(group)
        self.sets.append(np.frombuffer(shingles, np.uint64))
        self.sketches.append(sketch)

    def answer(self, doc_id: int, group: int, sketch: bytes, shingles: bytes) -> Iterator[tuple[int, int]]:
        """Links between a document and those that ask, one for each component that they join."""
        if self.table is None:
            self.table = np.frombuffer(b"".join(self.sketches), np.uint64).reshape(len(self.ids), -1)
            self.sizes = np.array(list(map(len, self.sets)))
        own = np.frombuffer(shingles, np.uint64)
        alike = sketch_similarity(self.table, np.frombuffer(sketch, np.uint64)) >= self.percent / 100 - _SLACK
        alike &= 100 * np.minimum(self.sizes, len(own)) >= self.percent * np.maximum(self.sizes, len(own))
        for i in np.flatnonzero(alike):
            one, other = self._root(self.groups[i]), self._root(group)
            if one != other and _overlap(self.sets[i], own, self.percent):
                self.joined[one] = other
                yield self.ids[i], doc_id


def _family_links(documents: DataFrame, originals: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join the groups which still share buckets."""
    rows = originals.select(F.explode("bands").alias("bucket"), "doc_id", "group")
    counts = rows.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("bucket").agg(F.max_by("group", F.struct("n", "group")).alias("family"), F.count("*").alias("groups")).where("groups > 1")
    asking = materialize(rows.join(mixed.select("bucket", "family"), "bucket").where("group != family").select("family", "doc_id").distinct(), "asking")
    families = asking.groupBy("family").agg(F.count("*").alias("n_asking"))
    inside = originals.select(F.col("group").alias("family"), "doc_id").join(dimension(families.select("family"), 1_000_000), "family", "left_semi")
    members = asking.unionByName(inside)
    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("columns")).join(families, "family")
    blocks = dimension(materialize(blocks.select("family", "columns", F.ceil(F.col("n_asking") / _BLOCK).cast("int").alias("lines")), "families"), 1_000_000)
    place = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asks = asking.join(blocks, "family").select("family", "doc_id", F.lit(False).alias("answers"), place("lines").alias("line"), every("columns").alias("column"))
    answers = members.join(blocks, "family").select("family", "doc_id", F.lit(True).alias("answers"), place("columns").alias("column"), every("lines").alias("line"))
    places = materialize(asks.unionByName(answers), "family_places")

    sets = _sets(documents, places, size).join(originals.select("doc_id", "group", "sketch"), "doc_id")
    key = ["family", "line", "column"]
    met = places.join(sets, "doc_id").repartition(*key).sortWithinPartitions(*key, "answers")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, block = None, None
        for batch in batches:
            links = []
            for *here, answers, doc_id, group, sketch, shingles in zip(*(batch[c] for c in (*key, "answers", "doc_id", "group", "sketch", "shingles"))):
                if here != at:
                    at, block = here, _Block(percent)
                if answers:
                    links += block.answer(doc_id, group, sketch, shingles) if block.ids else ()
                else:
                    block.ask(doc_id, group, sketch, shingles)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return met.mapInPandas(compare, "a bigint, b bigint")


def _sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(doc_id, shingles) of the documents that ``wanted`` names."""

    @F.pandas_udf("binary")
    def shingle_set(texts: pd.Series) -> pd.Series:
        return pd.Series([s.tobytes() for s in _shingle_sets(texts.tolist(), size)], dtype=object)

    ids = dimension(wanted.select("doc_id").distinct(), 2_000_000)
    return documents.select("doc_id", "text").join(ids, "doc_id", "left_semi").select("doc_id", shingle_set("text").alias("shingles"))


def _confirmed(documents: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    Every document sends its set to its hubs.  A hub with many members gets several places, each with a
    copy of the hub's set, so that no task receives all of them.
    """
    places = pairs.groupBy("b").agg((F.count("*") / _MEMBERS).cast("int").alias("last"))
    members = pairs.join(places, "b").select(F.col("a").alias("doc_id"), F.col("b").alias("hub"), F.pmod(F.xxhash64("a"), F.col("last") + 1).cast("int").alias("place"))
    hubs = places.select(F.col("b").alias("doc_id"), F.col("b").alias("hub"), F.explode(F.sequence(F.lit(0), "last")).alias("place"))
    sent = materialize(members.unionByName(hubs), "set_requests")

    sets = _sets(documents, sent, size)
    met = sets.join(dimension(sent, 2_000_000), "doc_id").select("hub", "place", (F.col("doc_id") != F.col("hub")).alias("member"), "doc_id", "shingles")
    met = met.repartition("hub", "place").sortWithinPartitions("hub", "place", "member")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = np.zeros(0, np.uint64)
        for batch in batches:
            links = []
            for hub, member, doc_id, raw in zip(batch["hub"], batch["member"], batch["doc_id"], batch["shingles"], strict=True):
                own = np.frombuffer(raw, np.uint64)
                if not member:
                    whole = own
                    continue
                if _overlap(whole, own, percent):
                    links.append((doc_id, hub))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return met.mapInPandas(compare, "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame, percent: int = 75, shingle_words: int = 5) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every document.

    Documents are linked when their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` in a hundred; component_id is the smallest doc_id reachable over links, and that
    document is kept.  Texts without words, null ones included, are linked with nothing; shorter texts are
    one shingle.  Rows without a doc_id are left out.  Repeated ids must have equal texts.
    """
    signed = materialize(signatures(documents, shingle_words), "signatures")
    filled = signed.where("n_shingles > 0")
    originals = filled.groupBy("digest").agg(F.min_by(F.struct("n_shingles", "bands", "sketch"), "doc_id").alias("s"), F.min("doc_id").alias("doc_id"))
    originals = materialize(originals.select("doc_id", "s.*", "digest"), "originals")
    grouped, links = originals.withColumn("group", F.col("doc_id")), None
    pairs = materialize(_hub_pairs(grouped, _HUBS, percent), "pairs")
    for most in (*_ROUNDS, "families"):
        if most == "families":
            found = materialize(_family_links(documents, grouped, shingle_words, percent), "family_links")
        else:
            group = lambda side: grouped.select(F.col("doc_id").alias(side), F.col("group").alias(f"group_{side}"))
            apart = pairs.join(group("a"), "a").join(group("b"), "b").where("group_a != group_b")
            if most:
                best = Window.partitionBy("a").orderBy(F.desc("estimate"), "b")
                apart = apart.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
            found = _confirmed(documents, materialize(apart.select("a", "b"), "open_pairs"), shingle_words, percent)
        groups = connected_components(found if links is None else links.unionByName(found))
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = groups.withColumnRenamed("node", "doc_id")
        grouped = materialize(originals.join(groups, "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id")).drop("component"), "grouped")
    classes = grouped.select("digest", "group")
    named = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")).join(classes, "digest", "left")
    component = F.coalesce("group", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
