"""Byte-level BPE and the alignment of two tokenizers against the libraries and a brute-force version."""

import itertools
import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from glidepath.llm import alignment, byte_pairs
from glidepath.llm.pieces import MODEL

PARTS = ["a", "b", " ", "  ", "\n", "\t", "'", "'s", "'re", "'ll", "'ve", "'d", "'t", "'m", "'l", "1", "23", "!", "?!", "é", "ß", "中", "文", " ", "　", " "]
PARTS += ["<|endoftext|>", "<|endof", "|>", "</s>", "́", "½", "Ⅷ", "🙂", "\x00", "\x1c", "\x85", "▁", "the", "word", "ing", "S", "\r\n", "٣", "<0x41>"]


@pytest.fixture(scope="module")
def files():
    return byte_pairs.load_tokenizer(), byte_pairs.load_tokenizer(MODEL)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(3000)]
    return [*made, None, "", " ", "a" * 5000, " " * 3000, "ab" * 3000, "7" * 3000, "中文字" * 400, "<|endoftext|>" * 3]


@pytest.mark.parametrize("special", [True, False])
@pytest.mark.parametrize("table_words", [1_000_000, 10])
def test_ids_and_texts_equal_the_library(files, texts, special, table_words, monkeypatch):
    monkeypatch.setattr(byte_pairs, "TABLE_WORDS", table_words)
    library = Tokenizer.from_str(files[0].decode())
    library.encode_special_tokens = not special
    encoder = byte_pairs.PairEncoder(files[0], special)
    for start in range(0, len(texts), 1000):
        some = texts[start : start + 1000]
        ids, lengths = encoder.encode(pa.array(some, pa.string()))
        want = [library.encode(t or "", add_special_tokens=False).ids for t in some]
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == want
        assert encoder.decode(ids, lengths) == [library.decode(w, skip_special_tokens=False) for w in want]


def test_any_ids_decode_as_in_the_library(files):
    library, ids = Tokenizer.from_str(files[0].decode()), np.random.default_rng(1).integers(0, 50257, 5000)
    want = [library.decode(x.tolist(), skip_special_tokens=False) for x in np.split(ids, 500)]
    assert byte_pairs.PairEncoder(files[0]).decode(ids, np.full(500, 10)) == want


def test_encoded_tables(spark, files, texts):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts[-60:])] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded string")
    both = byte_pairs.decode(byte_pairs.encode(docs, files[0]).drop("decoded"), files[0])
    assert Counter((r["doc_id"], r["decoded"]) for r in both.collect()) == Counter((i, t or "") for i, t, *_ in rows)
    assert byte_pairs.encode(docs.limit(0), files[0]).count() == 0


def test_document_byte_pairs(spark, files, texts, tmp_path):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_str(files[0].decode())
    for r in byte_pairs.document_byte_pairs(spark, str(tmp_path)).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids) and r["ids_sha256"] == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def aligned(texts, files):
    """Groups and links of every text, straight from the definition."""
    one, other = Tokenizer.from_str(files[0].decode()), SentencePieceProcessor(model_proto=files[1])
    one.encode_special_tokens = True
    alphabet = byte_pairs._byte_alphabet()
    for text in texts:
        found = one.encode(" " + text, add_special_tokens=False) if text else None
        a = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(found.ids, found.tokens)] if text else []
        b = [(i, bytes([int(p[3:-1], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode()) for i in other.encode(text or "") for p in [other.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            yield [], [], [], Counter()
            continue
        ends = [list(itertools.accumulate(len(t) for _, t in side)) for side in (a, b)]
        cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
        groups = [[[i for (i, _), e in zip(side, at) if x < e <= y] for side, at in zip((a, b), ends)] for x, y in zip(cuts, cuts[1:])]
        links = Counter()
        for x, y in groups:
            for (i, m), (j, n) in itertools.product(Counter(x).items(), Counter(y).items()):
                links[i, j] += m * n
        yield a, b, groups, links


@pytest.mark.parametrize("block_bytes, large_group", [(4 << 20, 4096), (500, 1)])
def test_alignment(spark, files, texts, monkeypatch, block_bytes, large_group):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(alignment, "LARGE_GROUP", large_group)
    texts = [*texts[:300], *texts[:20], *(t and t[:300] for t in texts[-9:])]
    found = list(aligned(texts, files))
    documents = Counter(pair for *_, links in found for pair in links)
    highest = {a: max(n for (x, _), n in documents.items() if x == a) for a, _ in documents}
    as_text = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    want = []
    for i, (a, b, groups, links) in enumerate(found):
        best = sum(n for pair, n in links.items() if documents[pair] == highest[pair[0]])
        digest = sha256(as_text(groups).encode()).hexdigest() if groups else ""
        want.append((i, len(a), len(b), len(groups), links.total(), best, sum(n * documents[p] for p, n in links.items()), digest))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, a string")
    assert sorted(map(tuple, alignment.align_tokenizers(docs, *files).collect())) == want
    assert [r["groups"] for r in alignment.token_groups(docs, *files).orderBy("doc_id").collect()] == [as_text(g) for *_, g, _ in found]
    assert alignment.align_tokenizers(docs.limit(0), *files).count() == 0


def test_documents_are_aligned_by_the_given_files(spark, files):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [r for r in alignment.aligned_documents(spark, folder).collect() if r["n_a"]]
    assert rows and all(r["n_groups"] <= min(r["n_a"], r["n_b"]) and r["n_best"] <= r["n_links"] <= r["count_sum"] for r in rows)
