import random
import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewlake.llm import best_fit
from reviewlake.llm.vocabulary import vocabulary_path
from tests.llm.rows import ODD_TEXTS, documents, saved


def sequences_of(places, counts):
    """The lengths in each sequence, with their offsets; every document of the counts has exactly one place."""
    filled, seen = defaultdict(list), defaultdict(list)
    for p in places:
        seen[p.length] += range(p.nth, p.nth + p.sequences)
        for i in range(p.sequences):
            filled[p.sequence_id + i].append((p.offset, p.length))
    assert {n: sorted(x) for n, x in seen.items()} == {n: list(range(c)) for n, c in counts.items() if c}
    return filled


@settings(max_examples=300, deadline=None)
@given(counts=st.dictionaries(st.integers(1, 40), st.integers(0, 30)))
def test_plan_places_every_document_once_without_gaps(counts):
    places, n = best_fit.plan(counts, 40)
    filled = sequences_of(places, counts)
    assert sorted(filled) == list(range(n))
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 40
    total = sum(k * c for k, c in counts.items())
    assert n <= max(1, 2 * total / 40 + 1)  # two neighbouring sequences are never half empty


def test_exact_complements_leave_no_padding():
    places, n = best_fit.plan({90: 3, 10: 1, 4: 1, 6: 1, 2: 1, 3: 1, 5: 1}, 100)
    assert n == 3 and len(places) == 9  # 90 with 10, with 6 and 4, and with 5, 3 and 2
    r = random.Random(1)
    counts = defaultdict(int)
    for _ in range(50_000):
        counts[min(2048, int(r.lognormvariate(5.5, 1)) + 1)] += 1
    places, n = best_fit.plan(counts, 2048)
    assert n <= 1.0005 * sum(k * c for k, c in counts.items()) / 2048 + 1


@pytest.mark.parametrize("partitions", [1, 5])
def test_pieces_hold_every_id_once(spark, tmp_path, partitions):
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    texts = [*ODD_TEXTS, "word " * 2047, "word " * 2048, *["some words more " * k for k in range(40)], "", ""]
    folder = saved(spark, documents(spark, texts).repartition(partitions), tmp_path)
    pieces = best_fit.well_filled_sequences(spark, folder).collect()
    own, filled = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append(p)
        filled[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        parts, at = sorted(own[i], key=lambda p: p.piece), 0
        assert len(parts) == -(-len(ids) // 2048)
        for k, p in enumerate(parts):
            assert (p.piece, p.start) == (k, at) and (p.length == 2048 or k == 0)
            part = ids[at:at + p.length]
            assert p.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            at += p.length
        assert at == len(ids)
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(filled) <= sum(p.length for p in pieces) / 2048 + 1


def test_repeated_rows_and_no_rows(spark, tmp_path):
    twice = documents(spark, ["the same text"] * 3, doc_id=[7, 7, 7])
    places = [(p.doc_id, p.offset) for p in best_fit.well_filled_sequences(spark, saved(spark, twice, tmp_path / "a")).collect()]
    assert len(set(places)) == 3
    assert best_fit.well_filled_sequences(spark, saved(spark, documents(spark, []), tmp_path / "b")).count() == 0
