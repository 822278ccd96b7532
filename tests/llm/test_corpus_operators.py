"""Corpus operators against brute force on small tables with odd rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from wattlake.llm import (
    exact_dedup, fingerprint, language_model, license_scan, mixing, packing, repeated_spans, secret_scan, simhash,
    toxicity,
)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = re.compile("[^\x20\x09-\x0D]+")


def test_exact_duplicates(docs, texts, empty, repeated):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub("[\x20\x09-\x0D]", "", t)].append((-len(t), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    left = exact_dedup.without_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, w in want.items() if w[2]}
    assert exact_dedup.without_exact_duplicates(empty).count() == 0
    assert sorted(r.text or "" for r in exact_dedup.without_exact_duplicates(repeated).collect()) == ["", "other text", "same words here"]


def test_texts_with_a_common_beginning_are_no_copies(spark):
    """Texts of one length share their first 64 characters, and an id or none."""
    header = "x" * 64
    rows = [(None, header + "a"), (None, header + "b"), (1, header + "c"), (1, header + "d"), (0, header + "d"), (1, header + " c")]
    left = exact_dedup.without_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text[64:]) for r in left} == {(None, "a"), (None, "b"), (1, " c"), (0, "d")} and len(left) == 4


def test_packing_keeps_every_token(docs, texts, empty, repeated):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, folder, max_tokens=256).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length in {1 << k for k in range(9)} and p.offset == 0 for p in pieces)
    for i, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
    assert packing.pack_documents(empty, folder).count() == 0
    assert packing.pack_documents(repeated, folder).where("start = 0").count() == 6


def test_repeated_spans(docs, texts, empty, repeated):
    seen, want = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        gone = np.zeros(len(data), dtype=bool)
        for j in range(len(data) - 49):
            if data[j:j + 50] in seen:
                gone[j:j + 50] = True
        seen |= {data[j:j + 50] for j in range(len(data) - 49)}
        want[i] = (len(data), bytes(b for b, g in zip(data, gone) if not g))
    found = repeated_spans.without_repeated_spans(docs).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in found} == want
    assert sum(r.n_spans for r in found) >= 3
    assert repeated_spans.without_repeated_spans(empty).count() == 0
    assert repeated_spans.without_repeated_spans(repeated).count() == 6


def test_repeated_spans_without_ids(spark):
    """Rows without doc_id are one last document, however many there are."""
    rnd = random.Random(12)
    words = [str(rnd.random()) for _ in range(3000)]
    passage = " ".join(words[:12])
    rows = [(1, passage)] + [(None, f"{' '.join(rnd.choices(words, k=6))} {passage if i % 3 == 0 else ''}") for i in range(1500)]
    found = repeated_spans.without_repeated_spans(spark.createDataFrame(rows + rows[1:3], "doc_id long, text string").repartition(4))
    kept = Counter(bytes(r.kept).decode() for r in found.collect())
    assert kept == Counter(t if i == 1 else t.removesuffix(passage) for i, t in rows + rows[1:3])


def test_simhash_groups(docs, texts, empty, repeated):
    prints = {}
    for i, text in texts.items():
        words = WORDS.findall(text.translate(LOWER))
        shingles = [" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    found = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}
    assert simhash.without_near_duplicates(empty).count() == 0
    assert simhash.near_duplicate_groups(repeated).count() == 6
    assert simhash.without_near_duplicates(docs).columns == docs.columns


def test_near_copies_with_shared_or_missing_ids(spark):
    rnd = random.Random(6)
    a, b, c, d = (" ".join(str(rnd.random()) for _ in range(50)) for _ in range(4))
    rows = [(1, a), (1, b), (2, b.replace(" ", "  ")), (None, c), (None, c + "\n"), (None, d), (3, d + " "), (3, d + " ")]
    left = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.strip()) for r in left) == sorted([(1, a), (1, b), (0, c), (3, d)])


def test_spanning_links_connect_what_all_pairs_would():
    rng = np.random.default_rng(1)
    flips = np.uint64(1) << rng.integers(0, 64, size=(300, 5), dtype=np.uint64)
    prints = np.unique(np.bitwise_xor.reduce(flips, axis=1))
    group = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    for _ in range(len(prints)):
        group = np.array([group[n].min() for n in near])
    linked = np.arange(len(prints))
    links = simhash.spanning_links(prints, 3)
    for _ in links:
        for a, b in links:
            linked[a] = linked[b] = min(linked[a], linked[b])
    assert len(set(linked)) == len(set(group)) and len(links) == len(prints) - len(set(group))


def test_fingerprints_of_edits(docs, texts, empty, repeated):
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    for r in fingerprint.edit_comparison(docs).collect():
        text, other = texts[r.doc_id], texts[following[r.doc_id]]
        half = len(text) // 2
        assert r.edited_sha256 == hashlib.sha256((text[:len(text) - half] + other[:half]).encode()).hexdigest()
        assert r.fingerprint == fingerprint.digest(text.encode()).hex()
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    assert fingerprint.edit_comparison(empty).count() == 0
    assert fingerprint.edit_comparison(repeated).count() == 6
    assert fingerprint.likeness(fingerprint.digest(b"abc" * 9), fingerprint.digest(b"abc" * 9)) == 1


def test_fingerprints_keep_large_ids(spark):
    ids = [None, 2**60 + 1, 2**60 + 3, 2**60 + 2, -2**60 - 1, None]
    docs = spark.createDataFrame([(i, f"text number {n} of six") for n, i in enumerate(ids)], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.edited_sha256 for r in fingerprint.edit_comparison(docs).collect()}
    assert set(found) == set(ids)
    mixed = fingerprint.edited("text number 2 of six", "text number 3 of six")  # 2**60 + 2 follows 2**60 + 3
    assert found[2**60 + 3] == hashlib.sha256(mixed.encode()).hexdigest()


def test_license_phrases_and_notices(docs, texts, empty, repeated):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    for i, text in texts.items():
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        hits = [(at, label) for phrase, label in license_scan.PHRASES.items() for at in range(len(words))
                if words[at:at + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(hits), ",".join(sorted({x[1] for x in hits})))
        assert (r.first_word, r.last_word) == ((min(hits)[0], max(hits)[0]) if hits else (None, None))
    assert [r.labels for r in found.values() if "apache" in r.labels] == ["apache-2.0"]
    assert license_scan.scan_licenses(empty).count() == 0
    assert license_scan.scan_licenses(repeated).count() == 6


def test_secret_positions(docs, texts, empty, repeated):
    for r in secret_scan.find_secrets(docs).collect():
        text, want = texts[r.doc_id], []
        for m in re.finditer(secret_scan.ASSIGNMENT, text):
            if len(m[2]) >= 6:
                want.append((m.start(), m.end(), "assign"))
        want += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted((s.start, s.end, s.kind) for s in r.spans if s.kind != "random") == sorted(want)
    assert secret_scan.find_secrets(empty).count() == 0
    assert secret_scan.find_secrets(repeated).count() == 6


def test_random_strings_stand_out(spark):
    rnd = random.Random(4)
    keys = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=40)) for _ in range(60)]  # made up
    names = [f"section{i}headingandsomemorewordsinlowercase" for i in range(60)]
    docs = spark.createDataFrame([(i, f"x {t} y") for i, t in enumerate(keys + names)], "doc_id long, text string")
    flagged = {r.doc_id for r in secret_scan.find_secrets(docs).where("size(spans) > 0").collect()}
    assert len(flagged & set(range(60))) >= 54 and len(flagged - set(range(60))) <= 3


def test_toxicity_on_held_out_documents(spark, empty):
    rnd = random.Random(2)
    slurs = ["grumbleface", "snotbucket", "wartnoggin", "dungbrain"]  # made up for the test
    calm = ["".join(rnd.choices("abcdefgh", k=6)) for _ in range(300)]

    def text(toxic, misspell=False):
        words = rnd.choices(calm, k=40)
        for _ in range(3 * toxic):
            w = rnd.choice(slurs)
            words.insert(rnd.randrange(40), w[:4] + w[5:] if misspell else w)
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (400, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows if i % 5] + [(None, 1), (7, None)], "doc_id long, toxic int")
    left = {r.doc_id for r in toxicity.without_toxic(docs, labels).collect()}
    assert left == {i for i, _, t in rows if not t} | {None, 400}
    terms, _ = toxicity.fit_toxicity(docs, labels)
    assert set(slurs) <= set(terms)
    assert toxicity.HitCounter(terms)(text(1, misspell=True))[1] == 3
    assert toxicity.HitCounter(terms)('he said "you grumbleface" to them')[2] == 1
    assert toxicity.without_toxic(empty, labels).count() == 0


def test_misspelled_short_terms(spark):
    """One misspelled term is enough, but other words close to a term are not."""
    rnd = random.Random(4)
    slurs = ["snurk", "blorf", "grob"]  # made up for the test
    calm = ["".join(rnd.choices("acehimpt", k=7)) for _ in range(300)] + ["grab", "snark"]
    text = lambda *more: " ".join(rnd.sample([*rnd.choices(calm, k=30), *more], 30 + len(more)))
    rows = [(i, text(rnd.choice(slurs)) if i % 4 == 0 else text(), int(i % 4 == 0)) for i in range(800)]
    new = [(1000, text("snurkk")), (1001, text("vlorf")), (1002, text("grobb")), (1003, text("grab", "snark"))]
    docs = spark.createDataFrame([r[:2] for r in rows] + new, "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    left = {r.doc_id for r in toxicity.without_toxic(docs, labels).collect()}
    assert left == {i for i, _, t in rows if not t} | {1003}


def test_automaton_agrees_with_edit_distance():
    def distance(a, b):
        d = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            d, last = [i], d
            for j, y in enumerate(b, 1):
                d.append(min(last[j] + 1, d[-1] + 1, last[j - 1] + (x != y)))
        return d[-1]

    rnd = random.Random(3)
    terms = tuple({"".join(rnd.choices("ab", k=rnd.randint(4, 8))) for _ in range(6)})
    automaton = toxicity.LexiconAutomaton(terms)
    for _ in range(2000):
        word = "".join(rnd.choices("ab", k=rnd.randint(3, 9)))
        near = min(distance(t, word) for t in terms)
        assert automaton.distance(word) == (near if near <= 1 else None)


def test_language_model(docs, texts, empty, repeated):
    from pyspark.sql import functions as F

    learn = F.col("doc_id") % 2 == 0
    scored = {r.doc_id: r for r in language_model.score_texts(docs, learn, F.col("doc_id") % 10 == 0).collect()}
    tokens = {i: WORDS.findall(t.translate(LOWER)) + [""] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 2 == 0 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        r = scored[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in ws))
    held = [r for i, r in scored.items() if i % 2]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score < 0 for r in held)
    assert language_model.score_texts(empty, F.lit(True), F.lit(False)).count() == 0
    assert language_model.score_texts(repeated, F.lit(True), F.lit(False)).count() == 6


def test_rare_words_are_contexts(spark):
    """Every one of 3,000 words always has the same follower."""
    from pyspark.sql import functions as F

    rnd = random.Random(8)
    follower = {f"w{i}": f"x{i}" for i in range(3000)}

    def text(swapped=False):
        words = rnd.choices(list(follower), k=60)
        after = [follower[w] for w in words]
        return " ".join(w for pair in zip(words, after[1:] + after[:1] if swapped else after) for w in pair)

    docs = spark.createDataFrame([(i, text(i == 1001)) for i in range(1002)], "doc_id long, text string")
    scored = language_model.score_texts(docs, F.col("doc_id") < 1000, F.col("doc_id") % 7 == 0)
    usual, swapped = (r.score for r in scored.where("doc_id >= 1000").orderBy("doc_id").collect())
    assert usual > swapped + 60


def test_mixing_meets_the_shares(spark, empty):
    rnd = random.Random(5)
    words = {"en": ["the", "of", "and"], "de": ["der", "und", "ein"]}
    rows = [(i, " ".join(rnd.choices(words[k], k=rnd.randint(3, 60))), k) for i in range(400) for k in ["de" if i % 8 == 0 else "en"]]
    docs = spark.createDataFrame(rows + [(None, None, None), (400, "", "en"), (0, rows[0][1], "de")], "doc_id long, text string, lang string")
    model = mixing.fit_domains(docs.selectExpr("text", "lang AS domain"), ("en", "de"))
    rates = mixing.mixing_rates(docs, model, {"en": 0.6, "de": 0.4}).collect()
    tokens = [sum(r.rate * r.tokens * r.posterior[k] for r in rates) for k in (0, 1)]
    assert tokens[1] / sum(tokens) == pytest.approx(0.4, abs=0.001)
    assert min(r.rate for r in rates) >= 0.99 and len(rates) == docs.count()
    mixed = mixing.mixed(docs, model, {"en": 0.6, "de": 0.4})
    share = Counter()
    for r in mixed.where("text IS NOT NULL").collect():
        share[r.lang] += len(r.text.split())
    assert share["de"] / sum(share.values()) == pytest.approx(0.4, abs=0.04)
    assert mixing.mixed(empty, model, {"en": 0.6, "de": 0.4}).count() == 0
