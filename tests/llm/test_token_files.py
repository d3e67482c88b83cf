import random
from array import array

import pytest
import zstandard
from pyarrow import BufferReader, fs
from rows import ODD, documents
from tokenizers import Tokenizer

from churnwell.llm import token_files as T

# Texts invented to meet special tokens, contractions, rare and capital letters.
TEXTS = [*ODD, "It's I'LL 'S x<|endoftext|>y", "\x1c\x1d a\x85b\xa0c", "ΑΣ Σ", "é ́x É", "12a3", "!!'s ''t #", "İI ı"]


def test_files_give_back_the_library_s_ids_in_order(spark, scratch):
    known = Tokenizer.from_file(T.default_tokenizer())
    docs = documents(spark, TEXTS).orderBy("n_chars", "text").repartition(5)
    places = T.write_tokens(docs, scratch, T.default_tokenizer(), frame_bytes=100)
    rows = sorted(T.read_tokens(places, scratch).collect())
    assert len(rows) == len(TEXTS)
    start = 0
    for i, (doc_id, at, ids) in enumerate(rows):
        want = [*known.encode(TEXTS[i] or "", add_special_tokens=False).ids, 2]
        assert (doc_id, at, [*array("I", ids)]) == (i, start, want)
        start += len(want)


def test_random_texts():
    known, encoder, rng = Tokenizer.from_file(T.default_tokenizer()), T.WordEncoder(T.load(T.default_tokenizer())), random.Random(5)
    texts = ["".join(rng.choice("abSTd ÉñßſŽдЖԦ'’ \n\t\x1f\x851²½.<|#_́ǅ") for _ in range(80)) for _ in range(400)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert [*array("I", ids)] == known.encode(text, add_special_tokens=False).ids


def test_a_reader_decompresses_only_the_frames_it_needs(scratch):
    data = bytes(random.Random(1).randrange(256) for _ in range(1000))
    writer = T.FrameWriter(fs.LocalFileSystem().open_output_stream(f"{scratch}/a"), 64)
    for at in range(0, 1000, 130):
        writer.write(data[at:at + 130])
    writer.close()
    stored = open(f"{scratch}/a", "rb").read()
    reader = T.FrameReader(BufferReader(stored))
    assert reader.read(130, 50) == data[130:180] and reader.frames_read == 1
    assert all(reader.read(a, b) == data[a:a + b] for a, b in [(0, 1000), (63, 2), (999, 1), (64, 64), (5, 0)])
    plain = zstandard.ZstdDecompressor().stream_reader(stored, read_across_frames=True).read()
    assert plain == data
    broken = bytearray(stored)
    broken[-9 - 12 + 8] ^= 1  # checksum of the last frame
    with pytest.raises(ValueError, match="checksum"):
        T.FrameReader(BufferReader(bytes(broken))).read(990, 10)


def test_repeated_and_null_ids_keep_their_rows(spark, scratch):
    docs = spark.createDataFrame([(None, "a", 1), (3, "b", 1), (3, "b", 1), (1, None, 1)], "doc_id long, text string, first int")
    rows = T.read_tokens(T.write_tokens(docs, scratch, T.default_tokenizer()), scratch).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 3, 3] and [r["start"] for r in rows] == [0, 2, 3, 5]


def test_an_empty_table_gives_no_rows(spark, scratch):
    assert T.read_tokens(T.write_tokens(documents(spark, []), scratch, T.default_tokenizer()), scratch).count() == 0
