import hashlib
import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from reviewlake.llm import chunk_encoding, packing, token_counts
from reviewlake.llm.vocabulary import vocabulary_path
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, documents, saved


@pytest.fixture(scope="module")
def texts() -> list:
    r = random.Random(7)
    words = ["the", "Ärger", "it's", "12345", "été", "--", "\n", "unübersichtlichkeit", "x" * 300, "?!?", "don't", "ǅ"]
    prose = [" ".join(r.choices(words, k=r.randint(1, 900))) for _ in range(30)]
    shared = " ".join(r.choices(words, k=2000))
    joined = ["".join(r.choices(words, k=3000)) for _ in range(3)]  # hardly a blank to cut at
    return ODD_TEXTS + prose + [p + shared + p for p in prose[:5]] + joined + [prose[0], prose[0]]


def test_counts_equal_the_library(spark, texts, tmp_path):
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    got = {r.doc_id: r for r in
           token_counts.document_token_counts(spark, saved(spark, documents(spark, texts), tmp_path)).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 1024)


def test_chunked_encoding_equals_the_library(spark, texts, tmp_path):
    library = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    folder = saved(spark, documents(spark, texts), tmp_path)
    full = {r.doc_id: r for r in chunk_encoding.encode_documents(
        spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_path("word_bpe_49k.json")).collect()}
    digests = {r.doc_id: r for r in chunk_encoding.document_encoding_digests(spark, folder).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (full[i].ids, full[i].decoded) == (ids, decoded)
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_shared_passage_is_cut_alike_and_encoded_once():
    r = random.Random(3)
    passage = "".join(r.choices("abcdefgh ", k=40_000))
    with open(vocabulary_path("word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = chunk_encoding.ChunkEncoder(f.read())
    encoder.encode("one start " + passage)
    known = len(encoder.chunks)
    encoder.encode("quite another start, longer than the first " * 20 + passage)
    assert known > 20 and len(encoder.chunks) - known < 6


def test_pieces_hold_every_id_once(spark, texts, tmp_path):
    library = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    docs = documents(spark, [*texts, texts[-1]], doc_id=[*range(len(texts)), len(texts) - 1]).repartition(5)
    folder = saved(spark, docs, tmp_path)
    pieces = sorted(packing.packed_sequences(spark, folder).collect(), key=lambda p: (p.sequence_id, p.offset))
    at = 0
    for p in pieces:  # gapless, in full sequences
        assert (p.sequence_id, p.offset) == divmod(at, 2048) and 0 < p.length <= 2048 - p.offset
        at += p.length
    total = 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        copies = 2 if i == len(texts) - 1 else 1
        total += copies * len(ids)
        own = [p for p in pieces if p.doc_id == i]
        assert sum(p.length for p in own) == copies * len(ids)
        for p in own:
            piece = ids[p.start:p.start + p.length]
            assert p.ids_crc32 == zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)) and p.doc_tokens == len(ids)
    assert total == at


def test_empty_table(spark, tmp_path):
    folder = saved(spark, documents(spark, []), tmp_path)
    for job in (token_counts.document_token_counts, chunk_encoding.document_encoding_digests, packing.packed_sequences):
        assert job(spark, folder).count() == 0


def test_corpus_sample_equals_the_library(spark):
    folder = os.path.join(data_root(), "odd")
    library = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = chunk_encoding.document_encoding_digests(spark, folder).collect()
    expected = sorted((r.doc_id or -1, len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in rows)
    assert sorted((g.doc_id or -1, g.n_tokens) for g in got) == expected


def test_packing_keeps_a_bounded_number_of_words():
    path = vocabulary_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        words = packing.bounded_words(f.read())
    library = Tokenizer.from_file(path)
    for at in range(0, packing.KEPT_WORDS + 50_000, 10_000):
        text = " ".join("".join("abcdefghij"[int(d)] for d in str(n)) for n in range(at, at + 10_000))
        ids = words.encode(text)
        assert len(words) <= packing.KEPT_WORDS
    assert ids == struct.pack(f"<{len(ids) // 4}I", *library.encode(text, add_special_tokens=False).ids)
