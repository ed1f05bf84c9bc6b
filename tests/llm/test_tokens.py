"""Token operators against the tokenizer itself."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wattlake.llm.edit_counts import count_trees, edited_counts
from wattlake.llm.packing import document_pieces, dominating_sets, packed, packing_plan
from wattlake.llm.token_files import decode_block, pack_words, read_token_files, unpack_words, write_token_files
from wattlake.llm.tokens import WordEncoder


@pytest.fixture(scope="module")
def plain(tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    whole.encode_special_tokens = True
    return lambda text: whole.encode(text or "", add_special_tokens=False).ids


def test_words_encoded_apart_give_the_ids_of_whole_texts(tokenizer, plain):
    draw = random.Random(5)
    texts = ["".join(draw.choices("ab'!9sSéÉ×́ \n≮Σ.\x00tRdE—|<>", k=draw.randint(0, 30))) for _ in range(3000)]
    texts += [None, "", "it's O'Neil's 'S !'s x'll", "<|endoftext|>", "日本語 ½²"]
    found = []
    for ids, offsets, _, _ in WordEncoder(tokenizer).encode(pa.array(texts)):
        found += [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    assert found == [plain(t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**30 - 1)), max_size=300))
def test_packed_words_give_back_their_ids(ids):
    ids = np.array(ids, np.uint32)
    words = pack_words(ids)
    assert unpack_words(words, len(ids)).tolist() == ids.tolist()
    assert len(words) <= -(-len(ids) // 2)


def test_escaped_ids_are_put_back():
    words = pack_words(np.array([5, 0, 7], np.uint32))
    ids = decode_block(words.tobytes(), 3, np.array([1]), np.array([2**31 + 1]))
    assert ids.tolist() == [5, 2**31 + 1, 7]


def test_token_files_hold_all_documents_in_order(spark, odd_docs, no_docs, tokenizer, plain, tmp_path):
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        path = str(tmp_path / name)
        write_token_files(docs, path, tokenizer)
        sums = lambda ids, lengths: {"total": np.add.reduceat(ids.astype(np.int64), np.cumsum(lengths) - lengths)}
        found = sorted(read_token_files(spark, path, sums, "total long").collect(), key=lambda r: r.start)
        rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
        ids = [[*plain(r.text), 2] for r in rows]
        starts = np.cumsum([0, *map(len, ids)]).tolist()
        want = [(r.doc_id, s, len(i), sum(i)) for r, s, i in zip(rows, starts, ids)]
        assert [tuple(r) for r in found] == want


def test_packing_keeps_every_token_once(odd_docs, no_docs, tokenizer, plain):
    found = packed(document_pieces(odd_docs, tokenizer, 64), 64).collect()
    sequences = {}
    for r in found:
        assert len(r.ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 64
    long = sorted((r for r in found if r.doc_id == 7), key=lambda r: r.piece)
    assert [i for r in long for i in r.ids] == [*plain("word " * 30_000), 1]
    assert [r.start for r in long] == [64 * k for k in range(len(long))]
    assert len({r.doc_id for r in found}) == 11
    assert packed(document_pieces(no_docs, tokenizer)).count() == 0


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=9))
def test_plan_places_all_pieces_and_its_fixed_sets_cost_no_sequence(lengths):
    counts = {x: lengths.count(x) for x in lengths}
    bins = {}
    for run in packing_plan(counts, 12):
        for nth in range(run.pieces):
            place = run.offset + nth % run.each * run.length
            bins.setdefault(run.sequence + nth // run.each, []).append((place, run.length))
    assert sorted(x for b in bins.values() for _, x in b) == sorted(lengths)
    for parts in bins.values():
        ends = 0
        for place, x in sorted(parts):
            assert place == ends
            ends += x
        assert ends <= 12

    left, fixed = list(lengths), 0
    for length, partner, n in dominating_sets(counts, 12):
        fixed += n
        for x in [length, partner] * n:
            if x:
                left.remove(x)
    assert fixed + fewest(tuple(sorted(left)), 12) == fewest(tuple(sorted(lengths)), 12)


def fewest(lengths, capacity):
    """The least number of sequences, by trying every way."""
    states = {()}
    for x in reversed(lengths):
        states = {
            tuple(sorted([*s[:i], s[i] + x, *s[i + 1 :]] if i < len(s) else [*s, x]))
            for s in states
            for i in range(len(s) + 1)
            if i == len(s) or s[i] + x <= capacity
        }
    return min(map(len, states))


def test_counts_after_edits_equal_counts_of_the_edited_texts(spark, odd_docs, no_docs, tokenizer, plain):
    draw = random.Random(9)
    words = ["lorem", "ipsum's", "dolor!", "é", "\n", "  ", "sit"]
    texts = [" ".join(draw.choices(words, k=draw.choice([0, 1, 40, 300]))) for _ in range(60)]
    edits, want = [], {}
    for i, text in enumerate(texts):
        cuts = sorted(draw.sample(range(len(text) + 3), k=min(6, len(text) // 2 * 2)))
        after, done = "", 0
        for a, b in zip(cuts[::2], cuts[1::2]):
            new = draw.choice(["", "x", " new words ", None, "a" * 50])
            edits.append((i, a, b - a, new))
            after, done = after + text[done:a] + (new or ""), min(b, len(text))
        after += text[done:]
        want[i] = (len(plain(text)), len(plain(after)), len(after))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kind = "doc_id long, start int, length int, replacement string"
    changes = spark.createDataFrame([*edits, edits[0], (None, 0, 1, "x"), (10**6, 0, 1, "x")], kind)
    found = edited_counts(count_trees(docs, tokenizer), changes, tokenizer).collect()
    assert {r.doc_id: (r.tokens_before, r.tokens_after, r.chars_after) for r in found} == want

    one = edited_counts(count_trees(odd_docs, tokenizer), spark.createDataFrame([(7, 80_000, 3, "q")], kind), tokenizer)
    rows = {r.doc_id: r for r in one.collect()}
    assert one.count() == 12 and 0 < rows[7].chars_encoded < 400 and rows[1].tokens_after == 0
    assert edited_counts(count_trees(no_docs, tokenizer), changes, tokenizer).count() == 0
