"""Token alignment against a plain walk over byte offsets; the texts are made up."""

from __future__ import annotations

import os
from collections import Counter
from itertools import product

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nutriframe.llm import jobs
from nutriframe.llm.token_alignment import align_tokens, byte_side, with_link_counts

TEXTS = [
    None, "", " ", "hi", "  two  spaces\n\nnew\tline ", "naïve Größe 日本語 😀😀", "a ▁ mark", "x<|endoftext|></s>", "=" * 900, "word\x00word",
    "unbelievableness internationalisation", "hi", "word " * 9000, "The quick brown fox can't jump; 12345 times.", "q̣́zzzkwx" * 30,
]


def _plain(text):
    """(a ids, b ids) of each group, by comparing the end of every token."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=jobs.default_pieces())
    own_bytes = byte_side(jobs.default_ranks()).tokens
    ids = [bpe.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)]
    as_bytes = lambda p: bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
    raw = [[own_bytes[i] for i in ids[0]], [as_bytes(pieces.id_to_piece(i)) for i in ids[1]]]
    if any(b"".join(tokens) != b" " + text.encode() for tokens in raw):
        return []
    ends = [{}, {}]
    for side in (0, 1):
        at = 0
        for i, token in enumerate(raw[side]):
            at += len(token)
            ends[side][at] = i + 1
    groups, before = [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        now = ends[0][end], ends[1][end]
        groups.append(tuple(ids[side][before[side] : now[side]] for side in (0, 1)))
        before = now
    return groups


def test_alignment_equals_a_plain_walk(spark):
    docs = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").withColumns({"row": F.lit(1), "pairs": F.lit(1)})
    aligned = align_tokens(docs.coalesce(2), jobs.default_ranks(), jobs.default_pieces())
    groups = [_plain(t) if t else [] for t in TEXTS]
    links = [Counter(p for a, b in own for p in product(a, b)) for own in groups]
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    spelled = {r["doc_id"] or 0: r["groups"] for r in aligned.collect()}
    assert spelled == {i: ";".join("|".join(",".join(map(str, side)) for side in g) for g in own) for i, own in enumerate(groups)}
    for row in with_link_counts(aligned).collect():
        own, linked = groups[row["doc_id"] or 0], links[row["doc_id"] or 0]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (*(sum(len(g[s]) for g in own) for s in (0, 1)), len(own), linked.total())
        assert row["n_best"] == sum(n for (a, b), n in linked.items() if counts[a, b] == best[a])
        assert row["count_sum"] == sum(n * counts[pair] for pair, n in linked.items())


def test_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert with_link_counts(align_tokens(none, jobs.default_ranks(), jobs.default_pieces())).count() == 0


def test_job_leaves_texts_without_tokens_undigested(spark, odd_folder):
    rows = jobs.aligned_documents(spark, odd_folder).collect()
    assert rows and all((r["groups_sha256"] == "") == (r["n_a"] == 0) for r in rows)
