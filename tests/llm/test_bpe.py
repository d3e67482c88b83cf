import random

import pytest
from rows import ODD, documents
from tokenizers import Tokenizer

from churnwell.llm import bpe

# Texts invented to meet special tokens, contractions, rare letters and long runs.
TEXTS = [*ODD, "it's I'll 'S x<|endoftext|>y <|endoftext|>", "\x1c\x1d a\x85b\xa0c", "a" * 301, "٣٤ ՙֈ ͸"]


def test_ids_and_texts_equal_those_of_the_tokenizers_library(spark):
    known = Tokenizer.from_file(bpe.default_tokenizer())
    docs = documents(spark, TEXTS)
    coded = bpe.encode(docs, bpe.default_tokenizer())
    for row in coded.collect():
        assert row["ids"] == known.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
    for row in bpe.decode(coded, bpe.default_tokenizer()).collect():
        assert row["text"] == (TEXTS[row["doc_id"]] or "")


def test_random_texts(spark):
    known, codec, rng = Tokenizer.from_file(bpe.default_tokenizer()), bpe.Codec(bpe.load(bpe.default_tokenizer())), random.Random(2)
    texts = ["".join(rng.choice("ab théñ '\n1.<|́中") for _ in range(100)) for _ in range(300)]
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids == known.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("keep", [False, True])
def test_an_empty_table_gives_no_rows(spark, keep):
    assert bpe.round_trip(documents(spark, []), bpe.default_tokenizer(), keep_ids=keep).count() == 0
