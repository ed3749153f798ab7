"""Byte-pair encoding by speculation: guess each word's tokens, check the guess, merge only where it fails.

A word is first cut greedily into the longest tokens that fit.  A token sequence
is the true encoding exactly if every two neighbours, encoded together, stay
those two tokens, so the guess is checked pair by pair: the pairs of all new
words are compared with the known ones at once, and a new pair is merged out one
time only.  Words that fail are merged from single bytes as usual.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.documents import table

#: Words whose tokens a worker remembers.
CACHED_WORDS = 100_000
#: Texts up to this character, and with general punctuation, are split here.
LAST_COMMON = "\u017f"
_NO_MERGE = 1 << 62


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def spelled_out(pattern: str) -> str:
    """A split pattern with letters, numbers and white space listed, which the ``re`` module scans fastest."""
    common = [*map(chr, range(ord(LAST_COMMON) + 1)), *map(chr, range(0x2010, 0x2028))]
    for name, chars in (("\\p{L}", [c for c in common if unicodedata.category(c)[0] == "L"]),
                        ("\\p{N}", [c for c in common if unicodedata.category(c)[0] == "N"]),
                        ("\\s", [c for c in common if c in "\t\n\v\f\r \x85\xa0"])):
        pattern = pattern.replace(name, "".join(chars))
    return pattern


class WordBpe:
    """Encoder for a word-end BPE vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        vocab, self.end = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.token = {i: t for t, i in (vocab | self.special).items()}
        split = next(p for p in model["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find = re.compile(spelled_out(split["pattern"]["Regex"])).findall
        self.is_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.letters = byte_letters()
        self.first = [vocab[x] for x in self.letters], [vocab[x + self.end] for x in self.letters]
        self.merge = {vocab[a] << 32 | vocab[b]: rank << 32 | vocab[a + b]
                      for rank, (a, b) in enumerate(model["model"]["merges"])}
        self.byte = byte = {x: b for b, x in enumerate(self.letters)}
        # texts with other scripts are split by the library, as Unicode still adds letters there
        self.rare = re.compile(f"[^\\x00-{LAST_COMMON}\u2010-\u2027]").search
        self.library = Tokenizer.from_str(spec)
        self.parts = {}  # token -> its bytes, and whether it ends a word
        for text, i in vocab.items():
            last = text.endswith(self.end) and text != self.end
            self.parts[i] = bytes(byte[x] for x in (text[:-len(self.end)] if last else text)), last
        # a token that its own bytes don't merge to can't be part of an encoding
        known = {i: parts for i, parts in self.parts.items() if self.merged(*parts) == [i]}
        self.inner = {b: i for i, (b, last) in known.items() if not last}
        self.final = {b: i for i, (b, last) in known.items() if last}
        self.longest = max(map(len, [*self.inner, *self.final]), default=1)
        self.pairs: dict[int, bool] = {}
        # what words become, as text: ids, and tokens; special tokens are looked up as tuples
        self.ids: dict[str | tuple, str] = {}
        self.decoded: dict[str | tuple, str] = {}

    def merged(self, word: bytes, last: bool = True) -> list[int]:
        """The exact encoding: always merge the pair that comes first in the merge list."""
        if not word:
            return []
        ids = [self.first[0][b] for b in word]
        if last:
            ids[-1] = self.first[1][word[-1]]
        get = self.merge.get
        # for each neighbours the place in the merge list, then what they become
        ranks = [get(a << 32 | b, _NO_MERGE) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != _NO_MERGE:
            i = ranks.index(best)
            ids[i] = token = best & 0xFFFFFFFF
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get(ids[i - 1] << 32 | token, _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get(token << 32 | ids[i + 1], _NO_MERGE)
        return ids

    def guess(self, word: bytes) -> list[int]:
        """Longest tokens first, from left to right; empty if they leave no token for the end."""
        ids, at, n = [], 0, len(word)
        while at < n:
            if n - at <= self.longest and (i := self.final.get(word[at:])) is not None:
                ids.append(i)
                return ids
            for stop in range(min(n - 1, at + self.longest), at, -1):
                if (i := self.inner.get(word[at:stop])) is not None:
                    break
            else:
                return []
            ids.append(i)
            at = stop
        return []

    def compatible(self, pair: int) -> bool:
        a, b = pair >> 32, pair & 0xFFFFFFFF
        (left, _), (right, last) = self.parts[a], self.parts[b]
        return self.merged(left + right, last) == [a, b]

    def learn(self, words: list[str]) -> None:
        """Encode words not met before."""
        coded = [word.encode() for word in words]
        guesses = [self.guess(word) for word in coded]
        sizes = np.array([len(g) for g in guesses], dtype=np.int64)
        flat = np.array([i for g in guesses for i in g], dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = owner[1:] == owner[:-1]
        pairs, place = np.unique((flat[:-1] << 32 | flat[1:])[inside], return_inverse=True)
        known = self.pairs
        for pair in pairs.tolist():
            if pair not in known:
                known[pair] = self.compatible(pair)
        fits = np.array([known[pair] for pair in pairs.tolist()], dtype=bool)[place]
        wrong = sizes == 0
        wrong[owner[1:][inside][~fits]] = True
        for i in np.flatnonzero(wrong).tolist():
            guesses[i] = self.merged(coded[i])
        if len(known) > 4 * CACHED_WORDS:
            known.clear()
        token = self.token
        for word, ids in zip(words, guesses):
            self.ids[word] = " ".join(map(str, ids))
            self.decoded[word] = " ".join([token[i] for i in ids])

    def words(self, text: str) -> list[str]:
        """The words of a text between special tokens, as the vocabulary's own rules make them."""
        if self.rare(text):
            pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return [bytes(map(self.byte.__getitem__, piece)).decode() for piece, _ in pieces]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.find(text.lower())

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """For each text its token count, its ids and its tokens, both separated by one space."""
        split = []
        for text in texts:
            pieces = self.is_special.split(text) if "<|" in text else [text]
            split.append(self.words(text) if len(pieces) == 1 else
                         [w for i, piece in enumerate(pieces) for w in ([(piece,)] if i % 2 else self.words(piece))])
        if len(self.ids) > CACHED_WORDS:
            self.ids.clear()
            self.decoded.clear()
        new = set().union(*split).difference(self.ids)
        for word in [w for w in new if isinstance(w, tuple)]:
            self.ids[word], self.decoded[word] = str(self.special[word[0]]), word[0]
            new.discard(word)
        self.learn(list(new))
        for words in split:
            ids = " ".join(map(self.ids.__getitem__, words))
            yield ids.count(" ") + bool(ids), ids, " ".join(map(self.decoded.__getitem__, words))


def _encode(encoder, batch_chars: int = 1 << 21):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark drops a broadcast value, and the words it remembers, once a worker turns to other work
        bpe = encoder.value
        for batch in batches:
            sizes = np.cumsum(batch.column("chars").to_numpy())
            cuts = np.unique(np.append(np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, batch_chars)),
                                       len(batch)))
            for a, b in zip([0, *cuts.tolist()], cuts.tolist()):
                if b > a:
                    part = batch.slice(a, b - a)
                    n, ids, decoded = zip(*bpe.encode(part.column("text").to_pylist()))
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(x) for x in part.schema.names if x not in ("text", "chars")),
                         pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                        names=[*(x for x in part.schema.names if x not in ("text", "chars")), "n_tokens", "ids", "decoded"])
    return encode


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode every text with a word-end BPE vocabulary, and decode it again.

    ``tokenizer`` is the vocabulary file; by default ``word_bpe_49k.json`` in the
    folder that ``TOKENIZER_DIR`` names.  Special tokens written out in a text are
    encoded as such, none are added.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (decimal, separated by one space)
    and ``decoded`` (token texts separated by one space, as this kind of
    vocabulary decodes).  Null and empty texts have no tokens; repeated rows are
    encoded each; other columns are ignored.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(tokenizer, encoding="utf-8") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(WordBpe(file.read()))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
            .withColumn("chars", F.length("text").cast("long"))
            .mapInArrow(_encode(encoder), "doc_id long, n_tokens long, ids string, decoded string"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the decoded text."""
    return encode_texts(table(spark, folder, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
