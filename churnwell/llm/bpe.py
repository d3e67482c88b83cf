"""Byte-pair encoding and decoding by a depth-first walk over a trie of words."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from churnwell.llm.tables import read

# The word pattern of byte-level BPE vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters up to here are classed alike by every Unicode version; other texts go through the tokenizer's own splitter.
COMMON = "ԧ"
CACHED_WORDS = 400_000
CHUNK = 64


def byte_letters() -> dict[str, int]:
    """The printable letters that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encodes and decodes texts with the byte-level BPE vocabulary of a tokenizer file's content."""

    def __init__(self, content: str):
        spec, letters = json.loads(content), byte_letters()
        raw = {token: bytes(letters[c] for c in token) for token in spec["model"]["vocab"]}
        self.ids = {raw[token]: i for token, i in spec["model"]["vocab"].items()}
        self.ranks: dict[int, int] = {}  # by the pair of ids that merge
        self.made = {i: (-1, i, i) for i in self.ids.values()}  # how a token arises: rank, left and right part
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = (raw[t] for t in (merge if isinstance(merge, list) else merge.split(" ")))
            self.ranks[self.ids[a] << 32 | self.ids[b]] = rank
            self.made[self.ids[a + b]] = rank, self.ids[a], self.ids[b]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token in self.special:
            self.ids.pop(token.encode(), None)
        self.table = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.sizes = {i: len(token) for i, token in self.table.items()}
        lengths: dict[bytes, set[int]] = {}
        for token in self.ids:
            lengths.setdefault(token[-3:], {1, 2, 3}).add(len(token))
        self.lengths = {end: sorted(sizes, reverse=True) for end, sizes in lengths.items()}  # of tokens by last bytes
        self.stops = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words, self.rare = regex.compile(WORDS), regex.compile(f"[^\\x00-{COMMON}]")
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.agree: dict[int, bool] = {}
        self.cache: dict[str, tuple[int, ...]] = {}

    def adjacent(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens side by side.

        Undo their merges from the last to the first, on the side of the border only: if
        the two tokens then at the border form a pair that would have merged before, BPE
        would have joined across it.  Of equal merges, the one further left comes first.
        """
        key, before, fits = left << 32 | right, len(self.ranks), True
        while fits:
            fits = self.ranks.get(left << 32 | right, before) >= before
            (a, _, left_part), (b, right_part, _) = self.made[left], self.made[right]
            if a < 0 and b < 0:
                break
            before, left, right = (a, left_part, right) if a > b else (b + 1, left, right_part)
        self.agree[key] = fits
        return fits

    def encode_words(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Token ids of distinct words.

        Sorted words are the depth-first order of their trie.  ``last[n]`` is the last token
        of the encoding of the current word's first n bytes: the one token that ends there and
        may follow the last token before it.  Words keep the states of the prefix they share
        with the word before.
        """
        out, last, before, ids, agree, lengths = {}, [0], b"", self.ids, self.agree, self.lengths
        for data, word in sorted((w.encode(), w) for w in words):
            shared, size = 0, len(data)
            while before[shared:shared + 4] == data[shared:shared + 4] and shared < size:
                shared += 4
            while shared < size and before[shared:shared + 1] == data[shared:shared + 1]:
                shared += 1
            shared = min(shared, size)
            del last[shared + 1:]
            for end in range(shared + 1, size + 1):
                for length in lengths.get(data[end - 3:end] if end > 3 else data[:end], (3, 2, 1)):
                    start = end - length
                    if start < 0:
                        continue
                    token = ids.get(data[start:end])
                    if token is not None:
                        if not start:
                            break
                        fits = agree.get(last[start] << 32 | token)
                        if fits or fits is None and self.adjacent(last[start], token):
                            break
                last.append(token)
            tokens, before = [], data
            while size:
                token = last[size]
                tokens.append(token)
                size -= self.sizes[token]
            out[word] = tuple(tokens[::-1])
        return out

    def split(self, text: str) -> list[str]:
        """Words and special tokens of a text, in order."""
        if self.stops and self.stops.search(text):
            return [w for part in self.stops.split(text) if part
                    for w in ([part] if part in self.special else self.split(part))]
        if self.rare.search(text):
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return self.words.findall(text)

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text; the words new to the cache are encoded together."""
        split = [self.split(t) for t in texts]
        cache = self.cache
        new = {w for w in set().union(*split) if w not in cache}
        special = new & self.special.keys()
        found = self.encode_words(new - special) | {w: (self.special[w],) for w in special}
        cache |= found
        for words in split:
            yield list(chain.from_iterable(map(cache.__getitem__, words)))
        if len(cache) > CACHED_WORDS:  # by then the frequent words are in
            for word in found:
                del cache[word]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.table.__getitem__, ids)).decode("utf-8", "replace")


def load(path: str) -> str:
    """Content of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def worker_codec(held: dict) -> Codec:
    """The codec kept in a broadcast value: one for each Python worker, so the words it knows serve later tasks too."""
    if "codec" not in held:
        held["codec"] = Codec(held["content"])
    return held["codec"]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _map_codes(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, schema: str, make) -> DataFrame:
    """One row per document from ``make(codec, list of ids per text)``."""
    shared = docs.sparkSession.sparkContext.broadcast({"content": load(tokenizer)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shared.value)
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                columns = make(codec, codec.encode([t.as_py() or "" for t in part.column(1)]))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0)} | columns)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, schema)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) for every document; a null or empty text has no ids.  Rows stay apart, whatever their ids."""
    return _map_codes(docs, tokenizer, id_col, text_col, "doc_id long, ids array<int>",
                      lambda codec, coded: {"ids": pa.array(list(coded), pa.list_(pa.int32()))})


def decode(coded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, text) of rows (doc_id, ids); null ids give an empty text."""
    shared = coded.sparkSession.sparkContext.broadcast({"content": load(tokenizer)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shared.value)
        for batch in batches:
            texts = [codec.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "text": pa.array(texts, pa.string())})

    return coded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
               keep_ids: bool = False) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them, and the ids if wanted."""
    def digests(codec: Codec, coded: Iterator[list[int]]) -> dict:
        names = {i: str(i) for i in codec.table}
        rows = [(len(ids), hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                 hashlib.sha256(codec.decode(ids).encode()).hexdigest(), ids if keep_ids else None) for ids in coded]
        n_tokens, sums, decoded, ids = zip(*rows)
        return {"n_tokens": pa.array(n_tokens, pa.int64()), "ids_sha256": pa.array(sums), "decoded_sha256": pa.array(
            decoded)} | ({"ids": pa.array(ids, pa.list_(pa.int32()))} if keep_ids else {})

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return _map_codes(docs, tokenizer, id_col, text_col, schema, digests)


def round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return round_trip(read(spark, data_dir, "documents"), default_tokenizer())
