"""Whole results of the corpus jobs against plain Python over the same tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sectorflow.llm import jobs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir: str) -> str:
    """A folder of ordinary tables, and one with nulls, repeated rows and repeated keys."""
    return f"{data_dir}/{request.param}"


def rows_of(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*[table.column(c).to_pylist() for c in columns]))


def result(df, *columns: str) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


def rebuilt_conversations(folder: str) -> dict[int, list[tuple[str, str]]]:
    own = defaultdict(list)
    rows = [(c, t, r or "", x or "") for c, t, r, x in rows_of(folder, "conversations", "conv_id", "turn", "role", "text")]
    for c, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2].encode(), r[3].encode())):
        own[c].append((role, text))
    share = {c: zlib.crc32(str(c).encode()) % 6 for c in own}
    return {c: own.get(c - c % 100, [])[:share[c]] + own[c][share[c]:] for c in own}


def test_conversation_trie(spark, tables):
    whole = rebuilt_conversations(tables)
    members, below = defaultdict(list), defaultdict(list)
    for c, turns in whole.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, expected = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        convs = members[node]
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        saved[node] = (len(convs) - 1) * len(node[-1][1] if node else "") + sum(saved[x] for x in below[node])
        ends = ",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(node))
        expected[(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(below[node]),
                  leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())] += 1
    assert result(jobs.conversation_trie(spark, tables), "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                  "n_leaves", "saved_tokens", "ends_sha256") == expected


def test_source_divergence(spark, tables):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows_of(tables, "documents", "text", "lang", "source"):
        lang, source = lang or "", source or ""
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        sources[lang].add(source)
    expected = Counter()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= 30]

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in names}
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in names if o != s]
            terms = [(whole[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                expected.update((lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1))
    assert result(jobs.source_divergence(spark, tables), "lang", "source", "part", "item", "value", "rank") == expected


def test_url_verdicts(spark, tables):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    expected, ruled = Counter(), {}
    for page, url in rows_of(tables, "pages", "page_id", "url"):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = host.translate(LOWER)
        fits = [r for r in rules if (host + "/").endswith("." + r.partition("/")[0] + "/") or host == r.partition("/")[0]]
        fits = [r for r in fits if path.startswith("/" + r.partition("/")[2])]
        expected[page, host, path, rule := max(fits, key=len, default=None)] += 1
        ruled[page] = rules.get(rule)
    found = jobs.url_verdicts(spark, tables).collect()
    assert Counter((r.page_id, r.host, r.path, r.rule) for r in found) == expected
    assert all(r.verdict == (ruled[r.page_id] or r.verdict) and r.verdict in ("allow", "block") for r in found)


WORD = r"[^\x20\x09-\x0D]+"


def remainder(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


def documents(folder: str) -> list[tuple[int, str]]:
    return [(i, text or "") for i, text in rows_of(folder, "documents", "doc_id", "text")]


def test_web_archive(spark, tables):
    pages = [(i, (html or "").encode()) for i, html in rows_of(tables, "pages", "page_id", "html")]
    last = {}
    for page, payload in sorted(pages):
        last[payload] = page
    expected = Counter()
    for page, payload in pages:
        first = last[payload] if len(payload) >= 1000 else page
        expected[page, len(payload), hashlib.sha1(payload).hexdigest(), "response" if first == page else "revisit",
                 None if first == page else first] += 1
    assert result(jobs.web_archive(spark, tables), "page_id", "payload_bytes", "payload_digest", "record_type",
                  "refers_to") == expected


def test_text_likelihood(spark, tables):
    tokens = {i: [*re.findall(WORD, text.translate(LOWER)), None] for i, text in documents(tables)}
    count = Counter(t for i, own in tokens.items() if remainder(i) != 1 for t in own)
    total = sum(count.values())
    found = jobs.text_likelihood(spark, tables).collect()
    assert len(found) == len(tokens)
    better = 0
    for r in found:
        own = tokens[r.doc_id]
        base = sum(np.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            remainder(r.doc_id) == 1, len(own), sum(t in count for t in own), total)
        assert abs(r.base_score - base) <= 1e-5 * abs(base) and r.score <= 0
        better += (r.score - base) * r.held_out
    assert better > 0  # pairs of words say more of unseen texts than single ones


def test_quality_verdicts(spark, tables):
    found = {r.doc_id: r for r in jobs.quality_verdicts(spark, tables).collect()}
    kept = 0
    for i, text in documents(tables):
        own, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        windows = [tuple(own[k:k + 8]) for k in range(len(own) - 7)]
        often = Counter(windows)
        again = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        failed, r = len(own) < 20 or 100 * len(again) > 30 * len(own), found.pop(i)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and r.kept)
        kept += r.kept
    assert not found and kept > 0.75 * len(documents(tables))


def test_repeated_passages(spark, tables):
    texts = [(i, text.encode()) for i, text in documents(tables)]
    starts = Counter(hash(data[k:k + 400]) for _, data in texts for k in range(len(data) - 399))
    expected = Counter()
    for i, data in texts:
        keep = np.ones(len(data) + 1, bool)
        for k in range(len(data) - 399):
            if starts[hash(data[k:k + 400])] > 1:
                keep[k:k + 400] = False
        spans = int((keep[1:] & ~keep[:-1]).sum())
        left = np.frombuffer(data, np.uint8)[keep[:-1]].tobytes()
        expected[i, len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest()] += 1
    assert result(jobs.repeated_passages(spark, tables), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_mix_by_source(spark, tables):
    size = {i: len(re.findall(WORD, text)) for i, text in documents(tables)}
    source = dict(rows_of(tables, "documents", "doc_id", "source"))
    whole = Counter()
    for i, n in size.items():
        whole[source[i]] += n
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(whole, key=lambda s: (s is None, (s or "").encode())))}
    target, free, left = {}, set(whole), sum(whole.values())
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > 3 * whole[s]}
        target |= {s: 3 * whole[s] if s in over else share * weight[s] for s in over or free}
        left -= sum(3 * whole[s] for s in over)
        free -= over or free
    taken, most = Counter(), Counter()
    for r in jobs.mix_by_source(spark, tables).collect():
        s = source[r.doc_id]
        assert (r["size"], r.source_size) == (size[r.doc_id], whole[s]) and abs(r.target - target[s]) <= 1e-6 * whole[s]
        assert r.taken <= 3 * r["size"] and (r.taken == 0 or r.taken % r["size"] == 0)
        taken[s] += r.taken
        most[s] = max(most[s], r["size"])
        size.pop(r.doc_id)
    assert not size and all(abs(taken[s] - target[s]) <= most[s] for s in whole)


def test_near_duplicates(spark, tables):
    sets = {}
    for i, text in documents(tables):
        own = re.findall(WORD, text.translate(LOWER))
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    least = {i: i for i in sets}

    def root(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i

    by_size = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    for k, a in enumerate(by_size):
        for b in by_size[k + 1:]:
            if 100 * len(sets[a]) < 80 * len(sets[b]):
                break
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                least[y] = x
    assert result(jobs.near_duplicates(spark, tables), "doc_id", "n_shingles", "component_id") == Counter(
        (i, len(own), root(i)) for i, own in sets.items())


def test_shard_along_curve(spark, tables):
    texts = {i: text.encode() for i, text in documents(tables)}
    sizes, slots = Counter(), defaultdict(set)
    for r in jobs.shard_along_curve(spark, tables).collect():
        data = texts.pop(r.doc_id)
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        sizes[r.shard] += r["size"]
        slots[r.shard].add(r.slot)
    most = max(len(text) for _, text in documents(tables)) * 4 + 1
    assert not texts and set(sizes) <= set(range(16)) and all(s == set(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * most


def test_toxic_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    label = dict(rows_of(folder, "labels", "doc_id", "toxic"))
    found = jobs.toxic_documents(spark, folder).collect()
    assert all(r.held_out == (remainder(r.doc_id) == 0) and r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in found)
    held = [(r.predicted, label[r.doc_id]) for r in found if r.held_out and label.get(r.doc_id) is not None]
    toxic = [p for p, y in held if y == 1]
    assert sum(toxic) > 0.9 * len(toxic) > 0 and sum(p == y for p, y in held) > 0.95 * len(held)


def test_benchmark_contamination(spark, tables):
    letters = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in rows_of(tables, "benchmark", "item_id", "text"):
        own = re.findall(letters, (text or "").translate(LOWER))
        for k in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[k:k + 13])].add(item)
    lengths, expected = {len(w) for w in windows}, Counter()
    for i, text in documents(tables):
        own, hit, items = re.findall(letters, text.translate(LOWER)), set(), set()
        for n in lengths:
            for k in range(len(own) - n + 1):
                if (w := tuple(own[k:k + n])) in windows:
                    hit |= set(range(k, k + n))
                    items |= {x for x in windows[w] if x is not None}
        expected[i, len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest(),
                 len(hit) > 0 and 20 * len(hit) >= len(own)] += 1
    assert result(jobs.benchmark_contamination(spark, tables), "doc_id", "n_words", "n_hit", "n_items", "items_sha256",
                  "contaminated") == expected


def test_secret_spans(spark, tables):
    kinds = {"assign": r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least, expected, every = {"assign": 6, "access": 20, "hex": 24}, Counter(), {}
    for i, text in documents(tables):
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, pattern) in enumerate(kinds.items())
                       for m in re.finditer(pattern, text) if len(m[1]) >= least[kind])
        every[i] = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        expected[(i, *[sum(s[3] == kind for s in spans) for kind in kinds], hashlib.sha256(",".join(every[i]).encode()).hexdigest())] += 1
    found = jobs.secret_spans(spark, tables)
    assert result(found, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == expected
    for r in found.collect():
        assert [s for s in r.spans.split(",") if s and not s.startswith("random:")] == every[r.doc_id]


def test_corpus_pipeline(spark, tables):
    """Every kept row stands unchanged in the documents, in one gapless place of one shard; copies are gone."""
    before = dict(rows_of(tables, "documents", "doc_id", "text"))
    kept = corpus_pipeline.run(spark, tables).collect()
    assert all(before[r.doc_id] == r.text for r in kept)
    copies = Counter(r.doc_id for r in kept)
    assert 0.5 * len(before) < len(copies) and max(copies.values()) <= 3
    slots = defaultdict(set)
    for r in kept:
        slots[r.shard].add(r.slot)
    assert sum(map(len, slots.values())) == len(kept) and all(s == set(range(len(s))) for s in slots.values())
    texts = Counter(before[i] for i in copies if len((before[i] or "").split()) >= 5)
    assert max(texts.values()) == 1
