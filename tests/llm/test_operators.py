"""The corpus operators on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import hashlib
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorflow.llm import (
    archives, contamination, conversations, divergence, language_model, mixing, quality, repeats, secrets, sharding,
    similar, toxicity, urls,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a null key, repeated rows and a long text."""
    long = " ".join(words(1, 30_000))
    near = long.replace(long[:40], "other beginning", 1)
    rows = [(1, None, "en", "a", 0), (2, "", None, None, 0), (None, "one two", "en", "a", 7), (3, long, "en", "b", 9),
            (3, long, "en", "b", 9), (4, near, "de", "b", 9), (5, " ".join(words(2, 300)), "de", None, 1)]
    return spark.createDataFrame(rows, DOCS)


def test_similar_documents(odd):
    found = {(r.doc_id, r.component_id) for r in similar.similar_documents(odd).collect()}
    assert found == {(1, 1), (2, 2), (None, None), (3, 3), (4, 3), (5, 5)}
    assert similar.similar_documents(odd.limit(0)).count() == 0


def test_similar_sets_in_blocks_match_all_pairs():
    rng = np.random.default_rng(3)
    base = np.sort(rng.choice(1 << 40, 300, False).astype(np.uint64))
    sets = [np.sort(np.where(rng.random(300) < rng.choice([0.02, 0.08, 0.3]), rng.integers(0, 1 << 40, 300).astype(np.uint64), base))
            for _ in range(60)]
    sizes = np.array([len(x) for x in sets])

    def groups(links):
        root = list(range(60))
        for a, b in links:
            root = [root[a] if r == root[b] else r for r in root]
        return [root.index(r) for r in root]

    every = [(i, j) for i in range(60) for j in range(i) if 100 * (c := len(np.intersect1d(sets[i], sets[j])))
             >= 80 * (600 - c)]
    assert groups(similar.tree_links(sets, sizes, 80)) == groups(every)
    crossing = [(i, j) for i, j in every if (i < 25) != (j < 25)]
    links = similar.tree_links(sets, sizes, 80, 25)
    assert set(groups(links)) >= {0} and all((i < 25) != (j < 25) for i, j in links) and bool(links) == bool(crossing)


def test_contamination_finds_places(spark, odd):
    item = " ".join(words(2, 300)[40:70])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "one two")], "item_id long, text string")
    assert len(contamination.benchmark_blocks(benchmark, block_bytes=10)) > 1
    found = {r.doc_id: r.matches for r in contamination.find_matches(odd, benchmark, block_bytes=10).collect()}
    assert [tuple(m) for m in found[5]] == [("7", 0, 40, 30)]
    assert [m.item_id for m in found[None]] == ["9"] and not found[1] and not found[3]
    assert contamination.find_matches(odd, benchmark.limit(0)).where("size(matches) > 0").count() == 0


def test_repeated_passages_go_everywhere(spark):
    passage = "".join(words(5, 200))[:450]
    rows = [(1, "x" + passage + "y"), (2, "é" + passage), (3, passage[:399]), (4, None), (5, "ab" * 300)]
    found = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert bytes(found[1].kept) == b"xy" and bytes(found[2].kept) == "é".encode()
    assert len(found[3].kept) == 399 and not found[4].kept and not found[5].kept


@pytest.mark.parametrize("task_tokens", [1 << 20, 100])
def test_model_is_normalised(spark, odd, monkeypatch, task_tokens):
    """After each word, the chances of all words and of one unknown word add up to 1, however pairs are split."""
    monkeypatch.setattr(language_model, "TASK_TOKENS", task_tokens)
    rows = [(i, " ".join(words(i, 50)[:40] + ["a", "b", "a", "b"])) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = language_model.learn(docs, 3)
    assert model.parts.first[-1] == (3 if task_tokens > 100 else sum(1 + r.tokens // 100 for r in language_model.word_counts(docs, 3).collect()))
    log, weight, count, pairs = {}, {}, {}, {}
    for r in model.words.collect():
        own, n = language_model.unpack(bytes(r.words), 5).tolist(), language_model.unpack(bytes(r.word_n), 5).astype(np.int64)
        log |= dict(zip(own, model.totals.word_log(n)))
        count |= dict(zip(own, n))
        weight |= dict(zip(own, np.frombuffer(r.weights, np.float32)))
    assert abs(np.exp(list(log.values())).sum() + model.totals.unknown - 1) < 1e-9
    for r in model.pairs.collect():
        before, after = (language_model.unpack(bytes(x), 5).tolist() for x in (r.before, r.after))
        worth = language_model._worth(language_model.unpack(bytes(r.n), 5).astype(np.int64), model.pair_worth)
        for b, a, x in zip(before, after, worth):
            pairs.setdefault(b, {})[a] = x / count[b]
    for w, followers in pairs.items():
        rest = 1 - sum(np.exp(log[a]) for a in followers)
        assert abs(sum(followers.values()) + np.exp(weight[w]) * rest - 1) < 1e-4
    assert sorted(pairs) == sorted(log) and language_model.score_texts(odd, docs).count() == 7


def test_packed_values_are_small_and_read_back():
    found = np.sort(np.random.default_rng(1).integers(0, 1 << 40, 500, np.uint64))
    often = np.sort(np.repeat(found, 20))
    assert len(language_model.pack(often, 5, steps=True)) < len(often)
    for x in (often, often[::-1], found[:1], found[:0]):
        for steps in (False, True):
            assert (language_model.unpack(language_model.pack(x, 5, steps=steps), 5) == x).all()


def test_pairs_seen_once_count(spark):
    rows = [(1, "red house"), (2, "blue boat"), *[(i, "and so on and so on") for i in range(3, 9)]]
    training = spark.createDataFrame(rows, "doc_id long, text string")
    new = spark.createDataFrame([(1, "red house"), (2, "red boat")], training.schema)
    score = {r.doc_id: r.score for r in language_model.score_texts(new, training, 3).collect()}
    assert score[1] > score[2] + 0.1


def test_mixing_reaches_targets(spark, odd):
    rows = [(i, "w " * (i % 50 + 1), "en", f"s{i % 7 % 3}", 0) for i in range(2000)]
    mixed = mixing.mix_sources(mixing.document_words(spark.createDataFrame(rows, DOCS)), "size")
    for r in mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("n")).collect():
        assert abs(r.n - r.t) <= 50
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    assert mixing.mixed_documents(odd).columns == odd.columns


def test_curve_is_continuous_and_shards_are_whole(odd):
    axes = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    place = sharding.hilbert_index(axes, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(axes[np.argsort(place)], axis=0)).sum(1) == 1).all()
    placed = sharding.sharded_documents(odd, 4)
    assert placed.count() == 7 and placed.select("shard", "slot").distinct().count() == 7


def test_archive_round_trip(spark):
    page = "é" * 600
    rows = [(1, "http://a/1", page), (2, "http://a/2", page), (3, None, None), (None, "u", "short"), (4, "u", "short")]
    packages = archives.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    found = {r.page_id: r for r in archives.read_packages(packages).collect()}
    assert (found[1].record_type, found[1].refers_to, found[1].payload_bytes) == ("revisit", 2, 1200)
    assert bytes(found[2].payload).decode() == page and found[3].payload_bytes == 0
    assert found[4].record_type == "response" and found[1].payload_digest == hashlib.sha1(page.encode()).hexdigest()
    store, path = archives.open_store(packages.first().path)
    with store.open_input_file(path) as file, zipfile.ZipFile(file) as package:
        assert package.testzip() is None and set(package.namelist()) == {archives.ARCHIVE, archives.INDEX}


def test_quality_limits_follow_the_group(spark, odd):
    rows = [(i, " ".join(words(i, 60)), "en", "a", 0) for i in range(300)] + [(999, "#$% " * 3 + " ".join(
        x + "###" for x in words(999, 60)), "en", "a", 0)]
    judged = quality.judge_quality(spark.createDataFrame(rows, DOCS))
    assert [r.doc_id for r in judged.where("not kept").collect()] == [999]
    assert quality.judge_quality(odd).count() == 7


def test_quality_rejects_outliers_of_a_uniform_group(spark):
    def text(i: int, before: str = "") -> list[str]:
        return [" ".join(before + x for x in words(i * 10 + k, 6)) for k in range(10)]

    repeated = text(901)
    repeated[3], repeated[6], repeated[9] = repeated[0], repeated[1], repeated[2]
    texts = {**{i: text(i) for i in range(300)}, 901: repeated, 902: text(902, "www")}
    rows = [(i, "\n".join(x), "en", "a", 0) for i, x in texts.items()]
    judged = quality.judge_quality(spark.createDataFrame(rows, DOCS)).where("not kept").collect()
    assert {(r.doc_id, r.base_failed) for r in judged} == {(901, False), (902, False)}


def test_one_repeated_line_is_no_outlier(spark):
    def text(i: int, repeated: int) -> str:
        lines = [" ".join(words(i * 200 + k, 6)) for k in range(100)]
        return "\n".join(lines[:repeated] + lines)

    rows = [(i, text(i, 50 if i == 7 else 1 if i % 40 == 0 else 0), "en", "a", 0) for i in range(1, 301)]
    judged = quality.judge_quality(spark.createDataFrame(rows, DOCS)).where("not kept").collect()
    assert 7 in {r.doc_id for r in judged} and not [r for r in judged if r.n_dup_lines == 1]


def test_random_strings_are_secrets(spark, odd):
    # the strings are made up for this test
    text = "é password = hunter22 and q7Zk2PpX9vLw4TnB8sYd3RfG6hJm1CcE but not zzzzzzzzzzzzzzzzzzzzzzzzzzzzz1"
    found = secrets.scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().secrets
    assert [(s.kind, text[s.start:s.end]) for s in found] == [
        ("assign", "password = hunter22"), ("random", "q7Zk2PpX9vLw4TnB8sYd3RfG6hJm1CcE")]
    assert secrets.scan_secrets(odd).where("size(secrets) > 0").count() == 0
    one_letter = spark.createDataFrame([(1, "z" * 1_000_000)], "doc_id long, text string")
    assert secrets.scan_secrets(one_letter).first().secrets == []


def test_keys_are_told_from_names_in_mixed_case(spark):
    """Made-up keys, a third of them without digits, among made-up identifiers."""
    rng = np.random.default_rng(11)
    signs = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"))
    keys = ["".join(rng.choice(signs[:52] if i % 3 == 0 else signs, 32)) for i in range(90)]
    parts = ["Customer", "Address", "Invoice", "Total", "Region", "Status", "Handler", "Index", "Value", "Report"]
    names = ["get" + "".join(rng.choice(parts, 4)) + ("" if i % 2 else "2") for i in range(60)]
    rows = [(i, f"see {value} there") for i, value in enumerate(keys + names)]
    found = {r.doc_id for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
             .where("size(secrets) > 0").collect()}
    assert sum(i < 90 for i in found) >= 85 and sum(i >= 90 for i in found) <= 3


def test_disguised_words_are_read(spark, odd):
    # abuse made up for this test, plain in training and disguised after it
    rows = [(i, " ".join(["hello", "world", "again"] * 5 + (["idiot"] if i % 4 == 0 else []))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scorer = toxicity.learn(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    assert scorer.restore("1d10t") == "idiot" and scorer.restore("idiooot") == "idiot"
    new = spark.createDataFrame([(1, "hello again 1d10t"), (2, "hello i d i o t again"), (3, "hello world")], docs.schema)
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(new, scorer).collect()}
    assert min(score[1], score[2]) > 0.5 > score[3]
    assert toxicity.learn(docs, docs.selectExpr("doc_id", "1 as toxic").limit(0)) and toxicity.score_toxicity(odd, scorer).count() == 7


def test_spaced_words_are_told_apart(spark):
    # abuse made up for this test
    rows = [(i, " ".join(["such", "a", "nice", "day", "and", "a", "walk"] * 5 + (["idiot", "moron"] if i % 4 == 0 else [])))
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scorer = toxicity.learn(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    new = spark.createDataFrame([(1, "such a m o r o n"), (2, "nice i d i o t m o r o n"), (3, "such a d a y")], docs.schema)
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(new, scorer).collect()}
    assert min(score[1], score[2]) > 0.5 > score[3]
    assert scorer.restore("i d i o t m o r o n") == "idiot moron"


@pytest.mark.parametrize("word", ["i.d.i.o.t", "i-d-i-o-t", "1d107", "iidiot", "(i_d_i_o_t)", "1d!0t!"])
def test_every_disguise_is_read(word):
    # abuse made up for this test
    counts = np.zeros((27, 27, 27))
    for text in ("hello", "world", "idiot"):
        x = [0, 0, *[ord(c) - 96 for c in text], 0]
        for a, b, c in zip(x, x[1:], x[2:]):
            counts[a, b, c] += 100
    restore = toxicity.Restorer.from_counts(counts)
    data = np.frombuffer(f"hello {word} hello".encode(), np.uint8)
    found = toxicity.disguised_words(data, np.array([0, len(data)]))[-1]
    assert {restore.hidden(x) for x in found} == {"", "idiot"}


def test_long_conversations_run_in_blocks(spark, monkeypatch):
    """Made-up turns: one long conversation, a copy of it, and one that it continues."""
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 7)
    monkeypatch.setattr(conversations, "BLOCK_IDS", 2)
    turns = [(c, t, "user", "ab" * (t % 3)) for c, n in ((4, 40), (5, 40), (9, 25), (12, 40)) for t in range(n)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    numbered = conversations.numbered_turns(table)
    own = conversations.with_shared_beginning(numbered, F.col("conv_id"), F.lit(0), 0)
    found = {r.depth: r for r in conversations.prefix_trie(own).collect()}
    assert sorted(found) == list(range(41)) and all(r.conv_id == 4 and r.n_leaves == 1 for r in found.values())
    assert [found[d].n_convs for d in (0, 25, 26, 40)] == [4, 4, 3, 3]
    assert found[25].ends_sha256 == hashlib.sha256(b"9").hexdigest()
    assert found[40].ends_sha256 == hashlib.sha256(b"4,5,12").hexdigest()
    assert found[0].saved_tokens == sum(2 * (t % 3) * (3 if t < 25 else 2) for t in range(40))
    assert conversations.prefix_trie(own.limit(0)).count() == 0


def test_source_audit_is_exact_and_breaks_ties_by_item(spark, monkeypatch):
    """Made-up texts; the second language has no term in enough documents."""
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 2)
    rows = [("b a \u00e9 B", "x", "s1"), ("a b c \u00e9", "x", "s1"), ("c c", "x", "s2"), (None, "x", None), ("only", "y", "s1"),
            ("other", "y", "s2")]
    table = spark.createDataFrame([(t, g, s, "clash") for t, g, s in rows], "text string, lang string, source string, n string")
    found = {(r.lang, r.source, r.part, r["rank"]): (r.item, r.value) for r in divergence.audit_sources(table, 2, 2).collect()}

    def share(n, total, kinds):
        return 1 + 10 ** 9 * (n + 5) // (total + 5 * kinds)

    # kept in x: a 2, b 3, c 3, \u00e9 2 of 10
    assert found["x", "s1", "term", 1] == ("b", share(3, 8, 4) - share(3, 10, 4))
    assert found["x", "s1", "term", 2] == ("a", share(2, 8, 4) - share(2, 10, 4))
    assert found["y", "s1", "pair", 1] == ("s2", 0) and ("y", "s1", "term", 1) not in found
    assert found["x", "", "pair", 2][0] in ("s1", "s2") and divergence.audit_sources(table.limit(0)).count() == 0


def test_url_filter_learns_from_labels(spark):
    """Made-up URLs: long numbers under one folder are blocked."""
    rng = np.random.default_rng(5)
    rows = [(f"https://h{i % 7}.example.{'net' if i % 2 else 'com'}/" + (f"x/{rng.integers(10 ** 11, 10 ** 12)}?a=1&b=2"
             if i % 3 == 0 else f"news/{'abcdefg'[i % 7:]}/page"), i % 3 == 0) for i in range(900)]
    table = spark.createDataFrame([*rows, (None, True), ("no address", None)], "url string, blocked boolean")
    learned = urls.learn_filter(table.where("crc32(url) % 4 > 0"))
    held = table.where("crc32(url) % 4 = 0").withColumnRenamed("blocked", "truth")
    judged = learned.judge(held, "url").select((F.col("blocked") == 1).alias("blocked"), "truth").collect()
    assert len(judged) > 100 and sum(r.blocked == r.truth for r in judged) > 0.95 * len(judged)


def test_url_verdicts_of_odd_addresses(spark):
    """Made-up addresses; without labels of both kinds the filter lets all pass."""
    rules = [urls.Rule("org/", urls.ALLOW), urls.Rule("a.org/b", urls.BLOCK)]
    rows = [(1, None), (2, "no host"), (3, "HTTP://A.Org/b?x#y"), (4, "x://b.a.org/bc"), (5, "x://ba.org/b"), (6, "x://org"),
            (7, "x://a.org:80/b"), (7, "x://a.org:80/b"), (8, "x://h/" + "a" * 100_000)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in rows], "page_id long, url string, host string")
    judged = urls.judge_urls(pages, rules, urls.learn_filter(urls.rule_labels(pages.limit(0), rules)))
    found = [(r.page_id, r.host, r.rule, r.verdict) for r in judged.orderBy("page_id").collect()]
    assert found == [(1, "", None, "allow"), (2, "", None, "allow"), (3, "a.org", "a.org/b", "block"),
                     (4, "b.a.org", "a.org/b", "block"), (5, "ba.org", "org/", "allow"), (6, "org", None, "allow"),
                     (7, "a.org:80", None, "allow"), (7, "a.org:80", None, "allow"), (8, "h", None, "allow")]
