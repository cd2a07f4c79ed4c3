"""Token pieces, packed sequences and length totals against direct computations."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm.bin_packing import Evolution, best_fit, crossover, pack_pieces, token_pieces
from tidemark.llm.token_counts import length_histogram, token_lengths
from tidemark.llm.tokenizing import TextEncoder, default_vocabulary

ODD_TEXTS = ["", None, "a  b", "a   b\n  c", " x", "x ", "a\n b", "\n\n b", "it's 's 12", "<|endoftext|> a", "a b <|endoftext|>", "<|endoftext|>",
             "a <|endoftext|>\n b<|endoftext|><|endoftext|>  c", "<|endoftext |> a", "é\xa0 b",
             "tab\t x \ty", "x\x1c y", "a\r b\r\nc d\n", "a\x0b b", "\x85 a", "日本 語 。", "🙂 🙂"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_plain_tokenizer(documents, tokenizer):
    texts = ODD_TEXTS + [r.text for r in documents.select("text").limit(60).collect()]
    encoded = TextEncoder(default_vocabulary()).batch(pa.array(texts, pa.string()))
    for text, ids in zip(texts, encoded.texts(at_once=7)):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def check_packing(packed, docs, tokenizer, capacity):
    """Pieces make up each document again, and sequences are gapless and within capacity."""
    by_doc, by_sequence = {}, {}
    for r in packed:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert sum(r.length for r in pieces) == len(ids) and len(pieces) == -(-len(ids) // capacity)
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_packing_keeps_every_token_and_wastes_little(documents, tokenizer):
    packed = pack_pieces(token_pieces(documents, default_vocabulary()), plan=Evolution(block_pieces=100)).collect()
    count = check_packing(packed, [(r.doc_id, r.text) for r in documents.collect()], tokenizer, 2048)
    assert count <= 1.05 * -(-sum(r.length for r in packed) // 2048)


def test_odd_rows_are_packed_one_by_one(odd_documents, tokenizer):
    packed = pack_pieces(token_pieces(odd_documents, default_vocabulary(), capacity=64), capacity=64).collect()
    assert sum(r.doc_id == 1 for r in packed) == 2
    once = [r for k, r in enumerate(packed) if r.doc_id != 1 or all(q.doc_id != 1 for q in packed[:k])]
    places = {(r.sequence_id, r.offset) for r in packed}
    assert len(places) == len(packed)
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert sum(r.length for r in once if r.doc_id == doc_id) == len(ids) + 1


def test_an_empty_table_gives_no_sequences(odd_documents):
    assert pack_pieces(token_pieces(odd_documents.limit(0), default_vocabulary())).count() == 0


def test_crossover_keeps_all_pieces_within_capacity():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 90, 300)
    parents = [best_fit(lengths, np.full(300, -1), np.arange(300), 100), np.arange(300)]
    child = crossover(lengths, *parents, 100, rng)
    assert len(child) == 300 and np.bincount(child, lengths).max() <= 100


def test_every_context_limit_follows_from_the_histogram(documents, odd_documents):
    for docs in (documents, odd_documents):
        lengths = np.array([r.tokens for r in token_lengths(docs, default_vocabulary()).collect()])
        rows = length_histogram(token_lengths(docs, default_vocabulary())).collect()
        assert sorted(r.tokens for r in rows) == np.unique(lengths).tolist()
        for r in rows:
            assert r.documents == (lengths == r.tokens).sum() and r.documents_longer == (lengths > r.tokens).sum()
            assert r.total_tokens == lengths[lengths <= r.tokens].sum()
            assert r.truncated_tokens == np.minimum(lengths, r.tokens).sum()
            assert r["quantile"] == pytest.approx((lengths <= r.tokens).mean())
    assert length_histogram(token_lengths(odd_documents.limit(0), default_vocabulary())).count() == 0
