"""Text operators on small rows against brute force, exact round trips and held-out accuracy.

All texts, addresses, chat turns and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nutriframe.llm import chat_format, jobs, near_duplicates, secret_scan, url_filter, warc
from nutriframe.llm.components import connected_components
from nutriframe.llm.decontamination import benchmark_hits
from nutriframe.llm.embedding_links import embedding_groups
from nutriframe.llm.near_duplicates import near_duplicate_groups
from nutriframe.llm.packing import Limits, pack_documents
from nutriframe.llm.quality import fit_quality, quality_score
from nutriframe.llm.toxicity import fit_toxicity, toxicity_score

DOCS = "doc_id long, text string"


def _words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randrange(4000)) for _ in range(n)]


def _roots(ids, linked):
    """Smallest reachable id of every id, by brute force."""
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_path_a_star_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(5, 4), (7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(21), 0) | dict.fromkeys(range(100, 120), 100)


@pytest.mark.parametrize("search", ["hubs and families", "small blocks of families only"])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, search):
    if search == "small blocks of families only":
        monkeypatch.setattr(near_duplicates, "_ROUNDS", ())
        monkeypatch.setattr(near_duplicates, "_BLOCK", 3)
    rng = random.Random(5)
    texts = [None, "", " \t", "one two", "One  two", "x " * 5000]
    for _ in range(12):
        base = _words(rng, 80)
        texts.append(" ".join(base))
        for edits in (0, 1, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(80)] = "new" + str(rng.randrange(999))
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    rows = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("group", F.lit(1))).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == _roots(range(len(texts)), linked)
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in enumerate(sets)}


def test_rows_of_the_near_duplicate_search_grow_with_the_group_not_its_square(spark, monkeypatch):
    """Copies with so many edits that about half of them are unlike any one hub."""
    rng, sizes, write = random.Random(8), {}, near_duplicates.materialize
    base = _words(rng, 100)
    copies = []
    for _ in range(800):
        copy = list(base)
        for at in rng.sample(range(100), rng.randrange(6)):
            copy[at] = "new" + str(rng.randrange(9999))
        copies.append(" ".join(copy))
    for n in (400, 800):
        counts = sizes.setdefault(n, [])
        monkeypatch.setattr(near_duplicates, "materialize", lambda df, label: (table := write(df, label), counts.append(table.count()))[0])
        near_duplicate_groups(spark.createDataFrame(list(enumerate(copies[:n])), DOCS)).count()
    assert max(sizes[800]) < 2.5 * max(sizes[400]) and sum(sizes[800]) < 2.5 * sum(sizes[400])


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    vectors = [v.tolist() for v in np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.08, base[:5] * 3])]
    labels = [i % 2 for i in range(20)] * 3 + [0, 1, 0, 1, None]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = [(i, j) for i in range(len(unit)) for j in range(i) if labels[i] is not None and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.98]
    rows = [(i, v, x) for i, (v, x) in enumerate(zip(vectors + odd, labels + [0] * len(odd), strict=True))]
    got = {r["vec_id"]: r for r in embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == _roots(range(len(rows)), linked)
    assert {i: r["n_links"] for i, r in got.items()} == {i: sum(i in pair for pair in linked) for i in range(len(rows))}


def test_crowds_of_copies_are_joined(spark):
    rng = np.random.default_rng(3)
    first, aside = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
    second = 0.985 * first + np.sqrt(1 - 0.985**2) * aside
    equal, close = [first] * 8 + [second] * 7, [v + rng.normal(size=16) * 1e-4 for v in [first] * 9 + [second] * 9]
    rows = [(i, v.tolist(), int(i >= 15)) for i, v in enumerate(equal + close)]
    got = {r["vec_id"]: (r["component_id"], r["n_links"], r["kept"]) for r in embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {i: (0, 14, i == 0) if i < 15 else (15, 17, i == 15) for i in range(33)}


def test_lone_pairs_in_a_large_label_are_found(spark):
    rng = np.random.default_rng(6)
    one, aside = rng.normal(size=(2, 3000, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    aside -= (aside * one).sum(axis=1)[:, None] * one
    two = 0.981 * one + np.sqrt(1 - 0.981**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([one, two]))]
    got = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert got.where("component_id != vec_id % 3000 or n_links != 1").count() == 0


def test_packing_keeps_every_id_once_and_all_limits(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rng = random.Random(1)
    texts = [None, "", "<|endoftext|> é 漢字", "z" * 5000, *[" ".join(_words(rng, rng.randrange(1, 300))) for _ in range(60)]]
    limits = Limits(tokens=256, segments=4, loss_tokens=200)
    docs = spark.createDataFrame([(i, t, "say it: ") for i, t in enumerate(texts)], DOCS + ", ask string").repartition(3)
    rows = pack_documents(docs, ranks, limits, prompt="ask", pool=16).toPandas()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        whole = np.frombuffer(b"".join(pieces["token_bytes"]), "<u4").tolist()
        assert whole == encode("say it: ") + encode(texts[doc_id] or "") + [0]
    assert rows["doc_id"].nunique() == len(texts)
    sums = rows.groupby("sequence_id").agg({"length": "sum", "loss_tokens": "sum", "doc_id": "size"})
    assert (sums.max().to_numpy() <= [256, 200, 4]).all()


def test_archives_give_back_every_page_and_single_records(spark):
    big = "<p>" + "é" * 2000
    pages = [(1, "http://a.example/x y\n", big), (2, None, big), (3, "http://b.example", "small"), (4, "u", "small"), (5, "u", None), (6, "v", big + "!")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), frame_bytes=3000)
    got = {r["page_id"]: r for r in warc.read_records(index).collect()}
    for page_id, _, html in pages:
        raw, row = (html or "").encode(), got[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 2) if page_id == 1 else ("response", None))
        assert page_id == 1 or bytes(row["payload"]) == raw
    assert [r["page_id"] for r in warc.read_records(index.where("page_id = 6")).collect()] == [6]


def test_reordered_benchmark_passages_are_found(spark):
    rng = random.Random(4)
    item, other = _words(rng, 40), _words(rng, 40)
    texts = [" ".join(_words(rng, 50) + item[20:] + _words(rng, 9) + item[:20]), " ".join(item[:12] + other[:8]), None, "", " ".join(other).upper()]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (7, " ".join(item)), (2, " ".join(other)), (3, None), (4, "too short")], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    for block_bytes in (32_000_000, 300):
        rows = docs.select("doc_id", F.inline(benchmark_hits(benchmark, block_bytes=block_bytes))).collect()
        assert sorted((r["doc_id"], r["item_id"], r["words"]) for r in rows) == [(0, 1, 40), (4, 2, 40)]


def test_secrets_by_pattern_and_by_model(spark):
    model = secret_scan.fit_secrets([])
    fresh = "ghp_" + "a8Kd93kfLs02mdkEJs83kdLsP20dkfJs93kd"
    texts = ['é token = "abc123"', "AKIA" + "B2" * 8, "f" * 24, "password=12345", f"deploy with {fresh} now", "call +1 (415) 555-0100", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS).select("doc_id", secret_scan.secret_spans(model).alias("s"), secret_scan.redacted(model).alias("t")).collect()
    kinds = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["s"]] for r in rows}
    assert kinds[0] == [("assign", 2, 17)] and kinds[1] == [("access", 0, 20)] and kinds[2] == [("hex", 0, 24)]
    assert kinds[4] == [("model", 12, 12 + len(fresh))]
    assert not any(kinds[i] for i in (3, 5, 6, 7))
    assert {r["doc_id"]: r["t"] for r in rows}[4] == "deploy with [SECRET] now"


def test_secrets_without_digits(spark):
    model = secret_scan.fit_secrets([])
    # Made-up credentials of letters only, and plain text beside them.
    secrets = {"login pwd: ": "correcthorsebattery", "pwd: ": "opensesameplease", "Authorization: Bearer ": "dGhpcIsNotARealTokenAtAllxYz", "use ": "ghp_aKdkfLsmdkEJskdLsPdkfJskdQwErTyUiOpZ"}
    plain = ["the secret ingredients of internationalisation", "call getElementsByClassName twice", "the key differences between authentication methods"]
    texts = [cue + secret + " then go" for cue, secret in secrets.items()] + plain
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS).select("doc_id", secret_scan.redacted(model).alias("t")).orderBy("doc_id").collect()
    assert [r["t"] for r in rows] == [cue + "[SECRET] then go" for cue in secrets] + plain


def test_harmless_addresses_are_allowed(spark):
    urls = [
        "http://farm.example/organic/cheap-eggs", "http://clinic.example/pharmacy/pills", "http://news.example.org/free-online-ads", "http://shop.example/item?click=1&track=abc",
        "http://school.example/adult-education/free-courses", "http://bank.example/loans/cheap-home-loans", "http://essex.example/sussex", "http://museum.example/nude-painting",
    ]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), []).collect()
    assert {r["verdict"] for r in got} == {"allow"}


def test_very_short_documents_leave_little_padding(spark, tmp_path):
    spark.createDataFrame([(i, "a") for i in range(3000)], DOCS).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = jobs.packed_documents(spark, str(tmp_path)).collect()
    assert sum(r["length"] for r in pieces) == 6000 and len({r["sequence_id"] for r in pieces}) == 6


def test_url_terms_in_query_and_fragment(spark):
    urls = ["http://a.example.org/?category=casino", "http://a.example.org/x#Poker-slots", "http://a.example.org?page=2&ref=x#top"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), []).orderBy("page_id").collect()
    assert [(r["verdict"], r["path"], r["strict_hits"], r["soft_hits"]) for r in got] == [("block", "/", ["casino"], []), ("block", "/x", [], ["poker", "slots"]), ("allow", "", [], [])]


def test_copies_with_repeated_or_missing_ids_are_dropped(spark):
    rng = random.Random(9)
    one, two, three = (" ".join(_words(rng, 40)) for _ in range(3))
    docs = spark.createDataFrame([(4, one), (4, one), (4, two), (None, two), (None, three), (None, three), (9, one)], DOCS)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r["text"] for r in got) == sorted([one, two, three])


def test_urls_by_rule_and_vocabulary(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow")]
    urls = ["https://A.Example.NET/en/casino", "http://x.net/y", "http://x.net", "http://casino.example.org/", "http://casinova.example.org/", "http://free.example.org/bets?x=porn", "http://free.example.org/", None, "casino"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [r["verdict"] for r in got] == ["allow", "block", "allow", "block", "allow", "block", "allow", "allow", "allow"]
    assert [r["rule"] for r in got][:3] == ["example.net/en/", "net/", None]
    assert (got[0]["host"], got[0]["path"], got[7]["host"], got[8]["path"]) == ("a.example.net", "/en/casino", "", "")


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<|end|>", r"<\|end|><\\|text|>", "<", "", "a\nb", "[\\INST]<|turn|>"])
def test_chat_texts_survive_the_template(spark, text):
    records = [{"messages": [{"role": "user", "content": text}, {"role": "assistant", "content": text}]}, {"prompt": text, "completion": text}, {"conversations": [{"from": "human", "value": text}, {"from": "gpt", "value": text}]}]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(8, None), (9, "{"), (10, '{"other": 1}')]
    done = chat_format.format_records(spark.createDataFrame(rows, "conv_id long, record string"))
    got = done.select("conv_id", chat_format.parse_turns(F.col("formatted")).alias("t"), chat_format.loss_text(F.col("segments")).alias("l")).collect()
    for r in got:
        assert (r["t"] is None) if r["conv_id"] > 7 else ([tuple(t) for t in r["t"]], r["l"]) == ([("user", text), ("assistant", text)], text)


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(8)
    clean = [" ".join(_words(rng, 30)).capitalize() + "." for _ in range(240)]
    noisy = [" ".join(w + "***" for w in _words(rng, 30)) for _ in range(60)]
    rude = [t + " You are an idiot and a loser." for t in clean[:60]]
    quality = fit_quality(clean[:200] + noisy[:40], [1] * 200 + [0] * 40)
    toxicity = fit_toxicity(clean[60:200] + rude[:40], [0] * 140 + [1] * 40)
    rows = [(i, t) for i, t in enumerate(clean[200:] + noisy[40:] + rude[40:] + [None, "", "word " * 30_000])]
    got = spark.createDataFrame(rows, DOCS).select("doc_id", quality_score(quality).alias("q"), toxicity_score(toxicity).alias("t")).orderBy("doc_id").collect()
    assert all(0 <= r["q"] <= 1 and 0 <= r["t"] <= 1 for r in got)
    assert sum((r["q"] >= 0.3) == (r["doc_id"] < 40) for r in got[:60]) >= 57
    assert sum((r["t"] >= 0.5) == (r["doc_id"] >= 60) for r in got[:80]) >= 76


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_duplicate_groups(docs).count() == 0
    assert pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).count() == 0
    assert embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert warc.read_records(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0
    assert docs.where(F.size(benchmark_hits(spark.createDataFrame([], "item_id long, text string"))) > 0).count() == 0
    assert secret_scan.train_secrets(docs).emission.any()
