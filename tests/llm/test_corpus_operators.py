"""Corpus operators against brute-force versions on small tables with odd rows.

All texts, including those that look like credentials, are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from glidepath.llm import (
    fingerprints,
    languages,
    lines,
    mixing,
    near_duplicates,
    neighbours,
    pieces,
    repeated_bytes,
    repeated_passages,
    repeats,
    secrets,
)
from glidepath.llm.suffixes import common_prefixes, suffix_order

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, spans string"


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, edited copies, shared passages, periodic, empty and null ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, shared = [text(rng.randint(60, 200)) for _ in range(25)], text(70)
    texts = [*base, *base[:5], None, "", " \t\n", "one", "ONE", "a" * 900, "-= " * 400, text(9000)]
    texts += [b + " " + shared + " " + text(5) for b in base[5:10]]
    for b in base[10:16]:
        words = b.split(" ")
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words).upper() if rng.random() < 0.5 else " ".join(words))
    rng.shuffle(texts)
    return [(i * 3, t, rng.choice(["x", "y", None]), rng.choice(["s1", "s2", "s2", None]), "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    """The rows as a stored corpus."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{path}/documents.parquet")
    return path


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def gone_bytes(rows, length):
    data = [(r[0], (r[1] or "").encode()) for r in rows]
    count = collections.Counter(d[j : j + length] for _, d in data for j in range(len(d) - length + 1))
    for doc_id, d in data:
        gone = np.zeros(len(d), dtype=bool)
        for j in range(len(d) - length + 1):
            if count[d[j : j + length]] > 1:
                gone[j : j + length] = True
        yield doc_id, d, gone


def kept_bytes(rows, length):
    for doc_id, d, gone in gone_bytes(rows, length):
        yield doc_id, int(gone.sum()), bytes(np.frombuffer(d, np.uint8)[~gone])


@pytest.mark.parametrize("frequent", [100_000, 2])
def test_repeated_strings(docs, rows, empty, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    got = repeated_bytes.remove_repeated_strings(docs).select("doc_id", "n_removed", "kept").collect()
    assert sorted((a, b, bytes(c)) for a, b, c in got) == sorted(kept_bytes(rows, 200))
    assert repeated_bytes.remove_repeated_strings(empty).count() == 0


def test_corpus_without_repeated_strings(spark, rows, folder):
    want = []
    for (doc_id, d, gone), (_, n_removed, kept) in zip(gone_bytes(rows, 200), kept_bytes(rows, 200)):
        want.append((doc_id, len(d), n_removed, int((np.diff(gone.astype(int), prepend=0) == 1).sum()), sha(kept)))
    got = repeated_bytes.documents_without_repeats(spark, folder).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def kept_words(rows):
    first, found = {}, []
    split = [(r[0], WORD.findall(r[1] or "")) for r in rows]
    for doc_id, w in split:
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j : j + 50]), doc_id)
    for doc_id, w in split:
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j : j + 50])] < doc_id for k in range(j, j + 50)}
        found.append((doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return found


@pytest.mark.parametrize("frequent", [100_000, 2])
def test_repeated_passages(docs, rows, empty, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    want = [(doc_id, n_removed, kept) for doc_id, _, n_removed, kept in kept_words(rows)]
    got = repeated_passages.remove_repeated_passages(docs).select("doc_id", "n_removed", "kept").collect()
    assert sorted(map(tuple, got)) == want
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_corpus_without_repeated_passages(spark, rows, folder):
    got = repeated_passages.documents_without_passages(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert sorted(map(tuple, got.collect())) == [(*r[:3], sha(r[3])) for r in kept_words(rows)]


def test_suffix_order_and_prefixes():
    tokens = np.random.default_rng(1).integers(0, 3, 700)
    order = suffix_order(tokens, 700)
    text = tokens.tolist()
    assert order.tolist() == sorted(range(700), key=lambda i: text[i:])
    shared = lambda a, b: next((k for k in range(700) if max(a, b) + k == 700 or text[a + k] != text[b + k]), 0)
    assert common_prefixes(tokens, order, 700)[1:].tolist() == [shared(a, b) for a, b in zip(order, order[1:])]


def test_near_duplicates(spark, docs, rows, empty, folder):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for r in rows:
        w = WORD.findall((r[1] or "").translate(fold))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    root = [r[0] for r in rows]
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and root[i] != root[j] and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted(map(tuple, got)) == [(r[0], len(s), c, r[0] == c) for r, s, c in zip(rows, sets, root)]
    assert len({r["component_id"] for r in got}) < len(rows)
    stored = near_duplicates.document_components(spark, folder).select("doc_id", "n_shingles", "component_id", "kept")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, got))
    assert near_duplicates.near_duplicates(empty).count() == 0


def edited_pairs(spark, n, edited):
    """Pairs of 100-word texts that differ in the last ``edited`` words; pair i has doc_id 2i and 2i + 1."""
    text = lambda i, end: " ".join([*(f"w{i}x{k}" for k in range(100 - edited)), *(f"{end}{i}x{k}" for k in range(edited))])
    return spark.createDataFrame([(2 * i + j, text(i, end)) for i in range(n) for j, end in enumerate("ab")], "doc_id long, text string")


def test_near_duplicates_at_a_lower_similarity(spark):
    found = near_duplicates.near_duplicates(edited_pairs(spark, 400, 16), percent=71)  # 80 of 112 shingles
    assert found.filter("kept").count() == 400


def test_pipeline_keeps_one_of_two_texts_alike_by_four_fifths(spark):
    left = lambda edited: corpus_pipeline.keep_one_of_near_duplicates(spark, edited_pairs(spark, 50, edited), "").count()
    assert left(10) == 50  # 86 of 106 shingles
    assert left(11) == 100  # 85 of 107


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    want = sorted(map(tuple, near_duplicates.near_duplicates(docs).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK", 1)
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == want


def test_piece_round_trip(docs, rows, empty):
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), "rb").read()
    table = pieces.WordTable(model)
    odd = ["a  b", " a ", "▁x▁ y", "\x00 é\n", "   "]
    more = docs.sparkSession.createDataFrame([(-i, t, "", "", "", "") for i, t in enumerate(odd, 1)], SCHEMA).union(docs)
    got = {r["doc_id"]: r for r in pieces.decode(pieces.encode(more, model), model).collect()}
    for doc_id, text in [*((-i, t) for i, t in enumerate(odd, 1)), *((r[0], r[1]) for r in rows)]:
        ids = table.processor.encode(text or "", add_eos=True)
        assert got[doc_id]["ids"] == ids and got[doc_id]["decoded"] == table.processor.decode(ids)
    assert pieces.encode(empty, model).count() == 0


def test_languages(spark, empty):
    rng = random.Random(5)
    text = lambda letters, n: " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))
    known = [(i, text("aaabcde" if i % 2 else "xyzzzuv", 80), "l1" if i % 2 else "l2") for i in range(80)]
    docs = spark.createDataFrame([*known, (900, None, "l1"), (901, "12 !!", None)], "doc_id long, text string, lang string")
    profiles = languages.train_profiles(docs.filter(~languages.held_out()))
    got = {r["doc_id"]: r for r in languages.identify_languages(docs, profiles).withColumn("held", languages.held_out()).collect()}
    assert all(got[i]["lang_pred"] == lang and 0 <= got[i]["score"] <= 1 for i, _, lang in known)
    assert [got[i]["lang_pred"] for i in (900, 901)] == ["und", "und"]
    assert all(r["held"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    assert languages.identify_languages(docs, languages.train_profiles(empty)).filter("lang_pred != 'und'").count() == 0


def test_pipeline_keeps_short_texts_in_a_language_of_many_characters(spark):
    # Made-up texts: 3000 Chinese characters, the frequent ones as frequent as in running text.
    rng = random.Random(6)
    characters, weights = [chr(0x4E00 + 5 * i) for i in range(3000)], [1 / (i + 20) for i in range(3000)]
    texts = ["".join(rng.choices(characters, weights, k=rng.choice([30, 100, 300]))) for _ in range(300)]
    rows = [(i, t, "zh" if i % 2 else None) for i, t in enumerate(texts)] + [(900, "12 -- !!", "zh"), (901, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    language_stage = corpus_pipeline.STAGES[0][1]
    for table in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        assert sorted(r["doc_id"] for r in language_stage(spark, table, "").collect()) == list(range(300))


def test_secrets(spark, empty):
    code = hashlib.sha256(b"made up").hexdigest()
    texts = [f"é token: '{code[:20]}' and password=short", f"x {code} AKIA{'Q7' * 8} y", "see kJ8xQz93LmW0vTr7YbNp4 there", None, "token=secret = \"abcdefghijk\""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rng = random.Random(8)
    parts = "get Set Config user Name file path Index value Type load Key Job Zone Query view Wrap Max quick Lazy Range Buffer 2 8 Pool Thread Yield Visitor".split()
    made = [("".join(rng.choices(secrets.ALPHABET, k=24)), True) for _ in range(3000)]
    made += [("".join(rng.choices(parts, k=6)), False) for _ in range(3000)]
    samples = secrets.labelled_tokens(spark).union(spark.createDataFrame(made, "token string, is_random boolean"))
    found = {r["doc_id"]: r for r in secrets.find_secrets(table, secrets.train(samples)).collect()}
    spans = lambda i, kind="rule_spans": [(s["kind"], texts[i][s["start"] : s["end"]]) for s in found[i][kind]]
    assert spans(0) == [("assign", f"token: '{code[:20]}")]
    assert spans(1) == [("hex", code), ("access", "AKIA" + "Q7" * 8)]
    assert spans(2) == [] and spans(2, "random_spans") == [("random", "kJ8xQz93LmW0vTr7YbNp4")]
    assert found[3]["rule_spans"] == [] and spans(4) == []
    assert secrets.find_secrets(empty, secrets.train(secrets.labelled_tokens(spark))).count() == 0


def test_unmarked_secrets_are_found_however_many_there_are(spark, tmp_path):
    # Made-up random strings and identifiers, none of them in the training samples.
    rng = random.Random(21)
    base62 = secrets.ALPHABET[:62]
    hidden = ["".join(rng.choices(rng.choice([base62, base62 + "+/"]), k=rng.randint(20, 40))) for _ in range(1000)]
    names = ["fetchCustomerInvoiceTotals", "monthly_revenue_by_region", "MAX_UPLOAD_RETRY_COUNT", "assets/images/header-logo", "Geschwindigkeitsbegrenzung", "4952935900253052"]
    table = spark.createDataFrame([(i, f"see {t} there") for i, t in enumerate(hidden + names)], "doc_id long, text string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"] for r in secrets.secret_spans(spark, str(tmp_path)).filter("spans LIKE '%random%'").collect()}
    assert len(found & set(range(1000))) >= 950
    assert not found - set(range(1000))


def test_line_dedup(spark, empty):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb", None, "", "b\nc\nd\nb\nc\nd"]
    clashing = "covered string, in_doc string, In_Text string, covered_ string, text_key string, lines string, starts string"
    table = spark.createDataFrame([(i, t, *["clash"] * 7) for i, t in enumerate(texts)], f"doc_id long, text string, {clashing}")
    found = lines.dedup_lines(table)
    assert found.columns == [*table.columns, "n_lines", "n_removed"]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in found.collect()}
    assert got == {0: (texts[0], 0), 1: ("x\ny", 4), 2: ("a\nb", 0), 3: (None, 0), 4: ("", 0), 5: ("", 6)}
    assert lines.dedup_lines(empty).count() == 0


def test_lines_against_all_windows(spark, tmp_path):
    rng = random.Random(12)
    texts = ["\n".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(120)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    seen, want = set(), []
    for i, text in enumerate(texts):
        own, gone = text.split("\n"), set()
        for j in range(len(own) - 2):
            gone |= {j, j + 1, j + 2} if tuple(own[j : j + 3]) in seen else set()
            seen.add(tuple(own[j : j + 3]))
        want.append((i, len(own), len(gone), "\n".join(x for j, x in enumerate(own) if j not in gone)))
    assert sorted(map(tuple, lines.deduplicated_lines(spark, str(tmp_path)).collect())) == want


def test_rule_spans_equal_those_of_regular_expressions(spark):
    rng = random.Random(14)
    parts = ["token", "API_key", "apikey", "Password", "secret", "=", ":", " ", '"', "'", "é", "AKIA", "ABCDEF0123", "abc123", "deadbeef" * 4, "0f" * 9, ".", "-x", "\n", "🙂"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500)]
    rules = {
        "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
        "hex": (re.compile("[0-9a-f]+"), 0, 32),
    }
    model = secrets.train(secrets.labelled_tokens(spark))
    for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect():
        text = texts[r["doc_id"]]
        want = [(m.start(), rank, m.end(), kind) for rank, (kind, (p, group, least)) in enumerate(rules.items()) for m in p.finditer(text) if len(m[group]) >= least]
        assert [tuple(s) for s in r["rule_spans"]] == sorted(want)
        tokens = [m.span() for m in re.finditer("[A-Za-z0-9+/_-]{16,}", text)]
        free = {(a, b) for a, b in tokens if not any(x < b and a < y for x, _, y, _ in want)}
        assert {(s["start"], s["end"]) for s in r["random_spans"]} <= free


def test_texts_with_very_many_digests(spark):
    text = " ".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(20_000))
    model = secrets.train(secrets.labelled_tokens(spark))
    found = secrets.find_secrets(spark.createDataFrame([(1, text), (2, "aB3x" * 500_000)], "doc_id long, text string"), model)
    assert [len(r["rule_spans"]) for r in found.orderBy("doc_id").collect()] == [20_000, 0]


def test_mixing(docs, rows, empty):
    plan = mixing.mix_sources(docs, block_words=50, shards=5).collect()
    size = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    taken = collections.Counter()
    for r in plan:
        assert r["size"] == size[r["doc_id"]]
        assert all(0 <= p["shard"] < 5 for p in r["pieces"]) and sum(p["words"] for p in r["pieces"]) <= 3 * r["size"]
        taken[r["source"]] += sum(p["words"] for p in r["pieces"])
    whole = {s: sum(size[r[0]] for r in rows if r[3] == s) for s in ("s1", "s2", None)}
    left, targets, weights = sum(size.values()), {}, {"s1": 5, "s2": 2, None: 1}
    while weights:
        level = left / sum(weights.values())
        full = [s for s, w in weights.items() if level * w > 3 * whole[s]]
        targets |= {s: 3 * whole[s] for s in full} or {s: level * w for s, w in weights.items()}
        left -= sum(3 * whole[s] for s in full)
        weights = {s: w for s, w in weights.items() if full and s not in full}
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sorted(map(str, plan)) == sorted(map(str, mixing.mix_sources(docs, block_words=50, shards=5).collect()))
    assert mixing.mix_sources(empty).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((3000, 16)).astype(np.float32)
    table = [(i, p.tolist()) for i, p in enumerate(points)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16)]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    hits = 0
    for q, found in got.items():
        scores = points.astype(float) @ points[q].astype(float)
        scores[q] = -np.inf
        hits += len(set(found) & set(np.argsort(-scores)[:20].tolist()))
    assert len(got) == 150 and hits / (20 * len(got)) >= 0.9
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_shortlist_keeps_whatever_can_be_among_the_largest():
    scores = np.array([1.0, 3.0, 3.0 - 1e-13, 2.0, 3.0, 3.0, -1.0])
    assert neighbours.shortlist(scores, 2, 1e-15).tolist() == [1, 4, 5]
    assert neighbours.shortlist(scores, 2, 1e-12).tolist() == [1, 2, 4, 5]
    assert neighbours.shortlist(scores, 7, 1e-12).tolist() == neighbours.shortlist(scores, 2, np.inf).tolist() == list(range(7))
    assert 3 in neighbours.shortlist(np.array([1.0, 0.0, 5.0, np.nan]), 1, 0.0)


def test_neighbours_of_repeated_ids_and_copies(spark):
    """Every pair is compared alone, so scores don't depend on which queries are searched together."""
    points = np.random.default_rng(6).standard_normal((1500, 24))
    points[700:740] = points[20]
    table = [(i % 1400, p.tolist()) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    key = ["query_id", "rank", "vec_id", "score"]
    whole = {tuple(r) for r in neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 40 = 20"), share=1.0).select(*key).collect()}
    alone = {tuple(r) for r in neighbours.nearest_neighbours(vectors, vectors.filter("vec_id = 20"), share=1.0).select(*key).collect()}
    assert {r for r in whole if r[0] == 20} == alone != set()
    assert [r[2] for r in sorted(alone, key=lambda r: r[1])] == sorted(range(700, 740))[:20]


def test_fingerprints(docs, rows, empty):
    found = fingerprints.with_next_text(docs, bucket_bytes=5000).collect()
    order = sorted(((r[0], r[1] or "") for r in rows), reverse=True)
    assert sorted(map(tuple, found)) == sorted((*a, b[1]) for a, b in zip(order, order[1:] + order[:1]))
    text = order[3][1] * 5
    one, edited = fingerprints.fingerprint(text), fingerprints.fingerprint("moved " + text[: len(text) // 2])
    assert fingerprints.likeness(one, one) == 1 and fingerprints.likeness(one, edited) > 0.7
    assert fingerprints.likeness(one, fingerprints.fingerprint("")) == 0
    assert fingerprints.with_next_text(empty).count() == 0
    assert "".join(fingerprints.as_text(fingerprints.fingerprint(""))) == ""


def test_next_text_of_any_ids(spark, tmp_path):
    rng = random.Random(15)
    ids = [rng.randrange(-(2**63) + 1, 2**63) for _ in range(250)]
    rows = [(i, f"text {n} " + "é" * rng.randrange(60)) for n, i in enumerate([*ids, *ids[:20], *range(2**60, 2**60 + 20)])] + [(None, "nobody's"), (None, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    want = [(*a, b[1]) for a, b in zip(order, order[1:] + order[:1])]
    got = [tuple(r) for r in fingerprints.with_next_text(docs, bucket_bytes=700).collect()]
    assert collections.Counter(got) == collections.Counter(want)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = collections.Counter()
    for i, text, after in want:
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        one, two, other = (fingerprints.fingerprint(t) for t in (text, edited, after))
        digest = hashlib.sha256(edited.encode()).hexdigest()
        found[i, len(text), digest, fingerprints.as_text(one), fingerprints.as_text(two), fingerprints.likeness(one, two), fingerprints.likeness(one, other)] += 1
    assert collections.Counter(map(tuple, fingerprints.edited_fingerprints(spark, str(tmp_path)).collect())) == found


def test_mixing_stage_keeps_rows_of_equal_id_apart(spark):
    # Weights and sizes are such that every document is taken once: one source with all its words.
    rows = [(1, "one two three", "s", "x"), (1, "four five six", "s", "y"), (1, "four five six", "s", "y"), (2, "seven", "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, pieces string")
    got = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert got.columns == docs.columns and sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


def test_whole_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert got.columns == ["doc_id", "source", "ids"] and got.count() > 0
    assert got.join(docs, "doc_id", "left_anti").count() == 0 and got.filter("ids IS NULL OR size(ids) < 2").count() == 0


def test_languages_of_a_corpus(spark, tmp_path):
    """Labels of held-out documents, here all wrong, must not matter."""
    words = {"en": "the house and the tree near this water", "de": "das Haus und der Baum an diesem Wasser", "xx": "zzq qqz zqz"}
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    rows = [(i, words[lang] + f" {i}", "xx" if held(i) else lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    rows += [(201, None, "en"), (202, "12 - 3", "de"), (203, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in languages.document_languages(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, r in got.items():
        assert r.held_out == held(i) and 0 <= r.score <= 1
        assert r.lang_pred == ("und" if i > 200 else ("en", "de")[i % 2])


def test_pieces_of_a_corpus(spark, rows, folder):
    processor = pieces.WordTable(open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), "rb").read()).processor
    want = []
    for r in rows:
        ids = processor.encode(r[1] or "", add_eos=True)
        want.append((r[0], len(ids), sha(" ".join(map(str, ids))), sha(processor.decode(ids))))
    assert sorted(map(tuple, pieces.document_pieces(spark, folder).collect())) == sorted(want)


def test_mix_of_a_corpus(spark, rows, folder):
    got = mixing.mixed_documents(spark, folder).collect()
    size = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    assert {r["doc_id"]: r["size"] for r in got} == size
    for source in ("s1", "s2", None):
        own = [r for r in got if r["source"] == source]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1 and all(r["taken"] <= 3 * r["size"] for r in own)


def test_neighbours_of_stored_embeddings(spark, tmp_path):
    """So few vectors are all compared, so ranks and scores are exact; copies tie."""
    points = np.random.default_rng(4).integers(-3, 4, (400, 8)).astype(np.float32)
    points[50:90] = points[:40]
    table = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000, None), (1020, [0.0] * 8), (1040, [float("inf")] * 8)]
    spark.createDataFrame(table, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    want = []
    for q in range(0, 400, 20):
        near = sorted((-float(points[q].astype(float) @ p), i) for i, p in enumerate(points.astype(float)) if i != q and p.any())[:20]
        want += [(q, rank, i, -away) for rank, (away, i) in enumerate(near, 1)] if points[q].any() else []
    got = neighbours.embedding_neighbours(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, got.collect())) == want
