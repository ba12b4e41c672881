"""Drop lines that many documents repeat, keeping each in one document.

A perfect hash over the repeated lines gives every line a slot; arrays of fingerprints, document counts and
keepers (the largest doc_id with the line) stand at the slots.  Documents look their lines up in the arrays:

1. Lines are counted by document.  A batch of documents adds up its own counts before they are shuffled.
2. The commonest lines, at most ``most_common`` of them whatever the table's size, form one index that goes
   to every task.  So a line that a third of all documents hold never meets in one place.
3. The other repeated lines are dealt to shards of bounded size.  Documents send the hashes of the lines
   that the first index doesn't know to the shards and get back those to drop.
4. The texts are read once more and rebuilt without the dropped lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.llm.perfect_hash import PerfectHash, build
from nutriframe.session import materialize

_BLANKS = " \t\n\x0b\x0c\r"
_INDEX = "levels array<binary>, fingerprints binary, counts binary, keepers binary"
#: Lines in a shard, about; a shard then takes some 15 MB.
_SHARD_LINES = 500_000


def line_hashes(text: str | None, min_chars: int) -> list[bytes | None]:
    """A 128-bit hash of each line's key, None for shorter keys.

    The key is the line without blanks at its ends and with A-Z in lower case.
    """
    keys = [line.strip(_BLANKS) for line in (text or "").split("\n")]
    return [xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None for key in keys]


def _words(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)


@dataclass
class LineIndex:
    """What is known of repeated lines, by the slots of a perfect hash."""

    slots: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def load(cls, row) -> LineIndex:
        """From a mapping with the columns that ``build_indexes`` returns."""
        array = lambda name, kind: np.frombuffer(row[name], kind)
        return cls(PerfectHash(list(row["levels"])), array("fingerprints", np.uint64), array("counts", np.int64), array("keepers", np.int64))

    def look_up(self, hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Document count (0: not repeated) and keeper of each line."""
        if not hashes or not len(self.counts):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        words = _words(hashes)
        slots = self.slots.slots(words)
        known = (slots >= 0) & (self.fingerprints[slots] == words[:, 1])
        return np.where(known, self.counts[slots], 0), self.keepers[slots]


def _different_lines(texts: list[str | None], min_chars: int) -> tuple[np.ndarray, list[bytes]]:
    """Each text's different lines: the place of the text, and the hash."""
    own = [set(line_hashes(text, min_chars)) - {None} for text in texts]
    return np.repeat(np.arange(len(texts)), list(map(len, own))), list(chain.from_iterable(own))


def repeated_lines(documents: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """(line, n_docs, keeper) for the hashes of lines that at least ``min_docs`` documents hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, lines = _different_lines(batch["text"].to_pylist(), min_chars)
            found: dict[bytes, list[int]] = {}
            for doc_id, line in zip(batch["doc_id"].to_numpy()[owners].tolist(), lines):
                entry = found.setdefault(line, [0, doc_id])
                entry[0] += 1
                entry[1] = max(entry[1], doc_id)
            columns = [list(found), *([entry[i] for entry in found.values()] for i in (0, 1))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["line", "n_docs", "keeper"])

    rows = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(count, "line binary, n_docs bigint, keeper bigint")
    return rows.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")).where(F.col("n_docs") >= min_docs)


def build_indexes(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard with the arrays of its lines; ``lines`` is what ``repeated_lines`` returns."""

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        words = _words(rows["line"].tolist())
        levels = build(words)
        order = np.argsort(PerfectHash(levels).slots(words))
        arrays = (words[:, 1], rows["n_docs"].to_numpy(np.int64), rows["keeper"].to_numpy(np.int64))
        return pd.DataFrame([(rows["shard"].iloc[0], levels, *(a[order].tobytes() for a in arrays))], columns=["shard", "levels", "fingerprints", "counts", "keepers"])

    return lines.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(index, f"shard int, {_INDEX}")


def _shard(shards: int) -> F.Column:
    return F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int")


def _found_in_shards(documents: DataFrame, common: LineIndex, shards: DataFrame, n_shards: int, min_chars: int) -> DataFrame:
    """(doc_id, lines): the hashes of lines that a document has to drop by what the shards know."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, lines = _different_lines(batch["text"].to_pylist(), min_chars)
            unknown = np.flatnonzero(common.look_up(lines)[0] == 0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owners[unknown])), pa.array(lines, pa.binary()).take(pa.array(unknown))], ["doc_id", "line"])

    asked = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(ask, "doc_id bigint, line binary").withColumn("shard", _shard(n_shards))
    known = shards.select("shard", F.struct("levels", "fingerprints", "counts", "keepers").alias("index"))
    met = asked.unionByName(known, allowMissingColumns=True).repartition("shard").sortWithinPartitions("shard", F.col("index").isNull())

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, index = None, None
        for batch in batches:
            for shard, rows in batch.groupby("shard", sort=True):
                if shard != at:
                    at, index = shard, None
                if rows["index"].iloc[0] is not None:
                    index, rows = LineIndex.load(rows["index"].iloc[0]), rows.iloc[1:]
                if index is not None and len(rows):
                    ids = rows["doc_id"].to_numpy(np.int64)
                    n, keepers = index.look_up(rows["line"].tolist())
                    yield rows.loc[(n > 0) & (keepers != ids), ["doc_id", "line"]]

    # Index rows have no doc_id, which pandas would turn into numbers with a fraction; -1 stands in.
    dropped = met.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1))).mapInPandas(answer, "doc_id bigint, line binary")
    return dropped.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(documents: DataFrame, min_docs: int = 3, min_chars: int = 20, most_common: int = 1_000) -> DataFrame:
    """Return doc_id, text, n_lines (before) and n_dropped for every row of ``documents``.

    Lines are compared without blanks at their ends and without regard to the case of A-Z.  A line of at
    least ``min_chars`` characters that at least ``min_docs`` documents hold stays only in the document with
    the largest doc_id among them, as often as it occurs there.  A null or empty text is one empty line.
    Rows that repeat a doc_id count as documents of their own and keep or drop the same lines.  Rows without
    a doc_id are not counted and stay as they are.  Other columns are ignored.
    """
    repeated = materialize(repeated_lines(documents, min_docs, min_chars), "repeated_lines")
    size = repeated.agg(F.count("*").alias("lines"), F.sum("n_docs").alias("uses")).first()
    # So many lines at most can each have their part of all uses.
    share = (size["uses"] or 0) / most_common
    first = build_indexes(repeated.where(F.col("n_docs") >= share), 1).first()
    common = LineIndex.load(first or dict(levels=[], fingerprints=b"", counts=b"", keepers=b""))
    n_shards = max(-(-size["lines"] // _SHARD_LINES), int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    others = build_indexes(repeated.where(F.col("n_docs") < share), n_shards)
    dropped = materialize(_found_in_shards(documents, common, others, n_shards, min_chars), "dropped_lines")
    # Texts are dealt by doc_id without being sorted.
    rows = documents.select("doc_id", "text").join(dropped.hint("shuffle_hash"), "doc_id", "left")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, gone = [text or "" for text in batch["text"].to_pylist()], [set(x or ()) for x in batch["lines"].to_pylist()]
            ids, drops = batch["doc_id"].to_pylist(), [0] * len(texts)
            owners, lines = _different_lines(texts, min_chars)
            n, keepers = common.look_up(lines)
            for i in np.flatnonzero(n):
                if ids[owners[i]] not in (None, keepers[i]):
                    gone[owners[i]].add(lines[i])
            sizes = [text.count("\n") + 1 for text in texts]
            for i in (i for i, own in enumerate(gone) if own):
                kept = [line for line, key in zip(texts[i].split("\n"), line_hashes(texts[i], min_chars)) if key not in gone[i]]
                texts[i], drops[i] = "\n".join(kept), sizes[i] - len(kept)
            columns = zip((ids, texts, sizes, drops), (pa.int64(), pa.string(), pa.int64(), pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["doc_id", "text", "n_lines", "n_dropped"])

    return rows.mapInArrow(rebuild, "doc_id bigint, text string, n_lines bigint, n_dropped bigint")
