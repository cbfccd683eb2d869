"""Exact tokenization of whole texts with a public tokenizer file, in bounded memory.

Texts up to HUGE characters are encoded piece by piece: a cut between a word and the white space after it
is one that no token crosses, so equal pieces are encoded once and remembered. Huge texts are encoded in
overlapping chunks with offsets. Two chunks are spliced where both give the same tokens around a place that is
either a single space or line end between visible characters, or lies between two letters, as in scripts without
spaces. Where they don't agree, the overlap is doubled, and at last the chunk itself, up to the whole text.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from types import ModuleType

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cordillera.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode white space
# Letters that stay letters when normalized; the capital dotted I falls apart in lower case.
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u017f"
# White space with what follows it. A plain word also ends before a full stop or comma.
PIECE = re.compile(rf"[{SPACE}]*[{LETTERS}]+(?=[{SPACE}.,]|\Z)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORD = re.compile(rf"( ?)([{LETTERS}]+)")
VISIBLE = rf"[^{SPACE}\n\x0b\x0c]"
GAP = re.compile(rf"(?<={VISIBLE})(?=[ \n]{VISIBLE})|(?<={VISIBLE}[ \n])(?={VISIBLE})")
HUGE, CHUNK, OVERLAP, AGREE = 50_000, 16_384, 512, 4
REMEMBERED = 500_000


class TextEncoder:
    """Token ids of texts as the library gives them, without special tokens added."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[str, bytes] = {}
        # A word's letters as the tokenizer's model sees them, so that words can skip the steps before it.
        self.model = self.tokenizer.model
        self.letters = str.maketrans({c: self._seen(c) for c in map(chr, range(0x180)) if WORD.fullmatch(c)})
        self.lead = {"": "", " ": self._seen(" a").removesuffix(self._seen("a"))}

    def _seen(self, text: str) -> str:
        steps = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = steps[0].normalize_str(text) if steps[0] else text
        return "".join(part for part, _ in steps[1].pre_tokenize_str(text)) if steps[1] else text

    def _packed(self, ids: list[int]) -> bytes:
        return b"".join(i.to_bytes(self.width, "little") for i in ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian integers of `width` bytes."""
        if len(text) > HUGE:
            return self._packed(self.encode_huge(text))
        pieces = PIECE.findall(text)
        try:
            return b"".join(map(self.known.__getitem__, pieces))
        except KeyError:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            new = []
            for piece in set(pieces).difference(self.known):
                if word := WORD.fullmatch(piece):
                    seen = self.lead[word[1]] + word[2].translate(self.letters)
                    self.known[piece] = self._packed([t.id for t in self.model.tokenize(seen)])
                else:
                    new.append(piece)
            for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self.known[piece] = self._packed(found.ids)
            return b"".join(map(self.known.__getitem__, pieces))

    def _tokens(self, text: str, start: int, end: int) -> list[tuple[int, int, int]]:
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return [(i, a + start, b + start) for i, (a, b) in zip(found.ids, found.offsets)]

    def encode_huge(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
        """Ids of `text` from overlapping chunks; the same as encoding it at once."""
        ids: list[int] = []
        start, tokens = 0, self._tokens(text, 0, min(chunk, len(text)))
        end = min(chunk, len(text))
        while end < len(text):
            width, splice = overlap, None
            while splice is None:
                begin, stop = max(start, end - width), min(len(text), end - width + chunk + width)
                ahead = self._tokens(text, begin, stop)
                splice = _splice(text, tokens, ahead, begin, end)
                if splice is None and begin == start:  # no common boundary: one chunk twice as long takes the place of both
                    stop = min(len(text), max(stop, 2 * end - start))
                    tokens, splice = self._tokens(text, start, stop), (None, 0)
                width *= 2
            left, right = splice
            if left is not None:
                ids += [t[0] for t in tokens[:left]]
                tokens, start = ahead[right:], ahead[right][1]
            end = stop
        return ids + [t[0] for t in tokens]


def _splice(text: str, before: list, after: list, begin: int, end: int) -> tuple[int, int] | None:
    """Indexes in both lists of the first token behind a common boundary within the overlap, if any.

    AGREE tokens on either side must be equal in id and place. Between two letters that is enough, too: tokens made
    by merging pairs are right wherever each two neighbours are, and both chunks show the two at the boundary.
    """
    left, right = ({t[1]: k for k, t in reversed(list(enumerate(tokens)))} for tokens in (before, after))
    for at in sorted(left.keys() & right.keys()):
        i, j = left[at], right[at]
        if not begin < at < end or min(i, j) < AGREE or i + AGREE > len(before) or j + AGREE > len(after):
            continue
        if before[i - 1][2] > at or before[i - AGREE:i + AGREE] != after[j - AGREE:j + AGREE]:
            continue  # a token may end inside a character
        if (text[at - 1].isalpha() and text[at].isalpha()) or GAP.match(text, at):
            return i, j
    return None


def worker_encoder(file: str) -> TextEncoder:
    """The encoder of this Python worker. It outlives a task, so the next one finds its pieces remembered."""
    kept = sys.modules.setdefault("cordillera_worker_encoders", ModuleType("cordillera_worker_encoders"))
    if file not in vars(kept):
        vars(kept)[file] = TextEncoder(file)
    return vars(kept)[file]


def _counter(file: str):
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = worker_encoder(file)
        for texts in batches:
            yield pd.Series([len(encoder.encode(t or "")) // encoder.width for t in texts], dtype="int64")
    return count


def with_token_counts(docs: DataFrame, file: str, text: str = "text") -> DataFrame:
    """Add n_tokens, the tokens of the whole `text`; NULL and empty texts have none. `file` must be readable
    on every executor. Each row stands alone, so repeated rows and skewed sources need no care."""
    count = F.pandas_udf(_counter(file), "bigint", F.PandasUDFType.SCALAR_ITER)
    return docs.withColumn("n_tokens", count(F.col(text)))


def document_token_counts_at(spark: SparkSession, folder: str, file: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text of `documents`, and whether it exceeds `limit` tokens. The tokenizer
    `file` defaults to word_bpe_49k.json in the folder named by TOKENIZER_DIR."""
    file = file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return with_token_counts(docs, file).select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
