"""Ranked search, phrases and best-fit packing against brute force."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from wattlake.llm import best_fit, collocations, ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def best_documents(docs, items, best):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    queries, found = defaultdict(set), set()
    for item, text in items:
        queries[item] |= set(terms(text))
    for item, words in queries.items():
        scores = []
        for i, c in counts:
            norm = 50 + 50 * sum(c.values()) * n // length if c else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * norm))
                        for w in words & c.keys())
            scores += [(-score, i is None, i)] * (score > 0)
        found |= {(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:best])}
    return found


@pytest.fixture(scope="module")
def items(spark, texts):
    own = [texts[-20 + 3 * i] for i in (2, 5, 40)]
    rows = [(i, " ".join(t.split()[:30])) for i, t in enumerate(own)] + [
        (7, own[0]), (7, own[1]), (7, own[1]), (8, None), (8, ""), (None, own[2]), (9, "no-such-term ?!"), (10, "äé AKIA the")]
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("best,shard,per_pass", [(5, 4096, 20_000), (3, 8, 40), (200, 16, 20_000)])
def test_search_ranks_like_a_full_scan(spark, docs, rows, items, monkeypatch, best, shard, per_pass):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(ranked_search, "TERMS_PER_PASS", per_pass)
    want = best_documents([r[:2] for r in rows], [tuple(r) for r in items.collect()], best)
    got = [tuple(r) for r in ranked_search.search(docs, items, best).collect()]
    assert set(got) == want and len(got) == len(want)


def test_search_with_ties_and_missing_ids(spark, docs, empty, repeated, items):
    words = spark.createDataFrame([(1, "same words"), (2, "other")], "item_id long, text string")
    found = sorted(tuple(r)[:3] for r in ranked_search.search(repeated, words).collect() if r.item_id == 1)
    assert found == [(1, 1, 1), (1, 2, 1), (1, 3, None)]
    assert ranked_search.search(empty, items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def phrases_by_hand(rows, min_count, best):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 80 * c[p[i:i + k]]}
        scored = []
        for p in often.keys() - inside:
            score, k = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        found |= {(lang, i + 1, p.decode(), -a, left, right, total[lang], -s)
                  for i, (s, a, p, left, right) in enumerate(sorted(scored)[:best])}
    return found


def test_phrases(spark, docs, rows, empty):
    rnd = random.Random(9)
    words = ["of", "the", "New", "york", "city", "hall", "ä", "b\x1fb", "日本"]

    def text():
        drawn = [w for _ in range(40) for w in rnd.choice([["new", "York", "City"], ["city", "hall"], [rnd.choice(words)]])]
        return "".join(w + rnd.choice([" ", " ", " ", "\t ", ", ", "\n", "."]) for w in drawn)

    made = [(text(), rnd.choice(["en", "en", "fr", None])) for _ in range(60)] + [(None, "en"), ("", None), ("... ,", "xx"), ("the " * 900, "yy")]
    corpus = spark.createDataFrame([(*r, "x") for r in made], "text string, lang string, words string").repartition(3)
    for min_count, best in ((30, 2000), (4, 25)):
        got = [tuple(r) for r in collocations.collocations(corpus, min_count, best).collect()]
        want = phrases_by_hand(made, min_count, best)
        assert set(got) == want and len(got) == len(want) > 10
    got = {tuple(r) for r in collocations.collocations(docs, 2, 500).collect()}
    assert got == phrases_by_hand([(r[1], r[2]) for r in rows], 2, 500)
    assert collocations.collocations(empty).count() == 0


def one_by_one(lengths, capacity):
    """Remaining room of each sequence when every piece is placed on its own."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return sorted(rooms)


def test_plan_is_best_fit_decreasing():
    rnd = random.Random(1)
    for capacity in (1, 2, 7, 10, 64, 100):
        for _ in range(40):
            lengths = [rnd.randint(1, capacity) for _ in range(rnd.randint(0, 150))]
            used = defaultdict(list)
            counts = Counter(lengths)
            for length, rank, per, sequence, offset in best_fit.best_fit_plan(counts, capacity).tolist():
                later = [r for n, r, *_ in best_fit.best_fit_plan(counts, capacity).tolist() if n == length and r > rank]
                for i in range(rank, min(later, default=counts[length])):
                    used[sequence + (i - rank) // per].append((offset + (i - rank) % per * length, length))
            for places in used.values():
                places.sort()
                assert [at for at, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
            assert sorted(capacity - sum(n for _, n in places) for places in used.values()) == one_by_one(lengths, capacity)
            assert sorted(used) == list(range(len(used)))


def test_best_fit_packing(docs, texts, empty, repeated):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = best_fit.pack_best_fit(docs, folder, max_tokens=256).collect()
    sequences, lengths = defaultdict(list), []
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert [p.piece for p in own] == list(range(len(own))) and {p.length for p in own[1:]} <= {256}
        lengths += [p.length for p in own]
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
        assert sum(n for _, n in places) <= 256
    assert len(sequences) == len(one_by_one(lengths, 256))
    assert best_fit.pack_best_fit(empty, folder).count() == 0
    assert best_fit.pack_best_fit(repeated, folder).count() == 6


def test_reports_have_checksums_and_ranks(spark, docs, rows, items, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    report = best_fit.best_fit_report(spark, str(tmp_path))
    assert report.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    alone = [r.ids_crc32 for r in report.where("length = 1").collect()]
    assert set(alone) == {zlib.crc32(bytes(4))} and len(alone) == sum(not r[1] for r in rows)
    assert ranked_search.search_report(spark, str(tmp_path)).agg({"rank": "max"}).first()[0] == 50
    assert collocations.collocation_report(spark, str(tmp_path)).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
