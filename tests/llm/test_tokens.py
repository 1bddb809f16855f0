"""The backtracking encoder against the tokenizers library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farebox.llm.bpe import Bpe, encode_and_decode

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def both():
    with open(VOCABULARY, encoding="utf-8") as file:
        return Bpe(file.read()), Tokenizer.from_file(VOCABULARY)


def agree(both, text):
    own, library = both
    ids = library.encode(text, add_special_tokens=False).ids
    assert own.encode(text) == ids
    assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("aeinorst hABΣς'éé!?.,-01ß日😀\n\t\x1c\xa0"), max_size=60))
def test_mixed_texts(both, text):
    agree(both, text)


def test_chosen_texts(both):
    for text in ("", "  ", "a" * 500, "haha" * 99, "x<|endoftext|>Y", "don't WE'LL", "ΑΣ. İstanbul", "é"):
        agree(both, text)


def test_table(spark, both):
    long = "Some words again and again. " * 20_000
    rows = [(1, None, 0), (2, "", 0), (3, "Hello there", 0), (3, "Hello there", 0), (None, "Hello", 0), (4, long, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = encode_and_decode(table, VOCABULARY).collect()
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    assert [r.ids for r in got] == [both[1].encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    assert encode_and_decode(table.limit(0), VOCABULARY).count() == 0
