"""SentencePiece encoding and decoding of whole texts.

The encoder gives the ids that merging adjacent symbols by score would give,
without merging the whole text. It takes the longest vocabulary match at each
position (Aho-Corasick) and accepts it if merging it together with the token
before it would leave both as they are. If no match fits, it steps back over
the last token and remembers the position as failed, so each position fails
once at most.

A chain of tokens is what merging gives exactly if every adjacent pair is:
the first merge across a boundary depends only on the two tokens beside it.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from storepulse.llm.words import WordTable

SPACE = "▁"
# Checked pairs of pieces kept per Python worker; the table starts afresh beyond this.
MOST_PAIRS = 200_000


def default_model() -> str:
    """The 32,000-piece model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder:
    """Encodes text with a merge-type SentencePiece model that has byte pieces."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        size = self.model.vocab_size()
        self.packed: dict[str, bytes] = {}
        self.scores: dict[str, float] = {}
        bytes_: list[int] = []
        for i in range(size):
            if self.model.is_byte(i):
                bytes_.append(i)
            elif not (self.model.is_control(i) or self.model.is_unknown(i)):
                piece = self.model.id_to_piece(i)
                self.packed[piece] = np.array([i], "<u4").tobytes()
                self.scores[piece] = self.model.get_score(i)
        if len(bytes_) != 256 or any(self.model.is_unused(i) for i in range(size)):
            raise ValueError("the model must have all byte pieces and no unused ones")
        self.byte_ids = bytes_
        self.matcher = ahocorasick.Automaton()
        for piece in self.packed:
            self.matcher.add_word(piece, len(piece))
        self.matcher.make_automaton()
        # The next shorter piece that each piece starts with; nothing for single characters.
        self.shorter = {
            piece: next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.packed), piece[:1])
            for piece in self.packed
            if len(piece) > 1
        }
        # No merge crosses from a letter to the space after it, unless a piece has such a place.
        inner = any(SPACE in piece.lstrip(SPACE) for piece in self.packed)
        self.words = re.compile(".+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        self.begin = np.array([self.model.bos_id()], "<u4").tobytes()
        self.end = np.array([self.model.eos_id()], "<u4").tobytes()
        self.known = WordTable(self.encoded)
        self.pairs: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.n_pairs = 0

    def merged(self, text: str) -> list[str]:
        """The pieces that merging by score, leftmost first among equals, leaves of a short text."""
        parts = list(text)
        scores = self.scores
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, before: str, piece: str) -> bool:
        """Find out and remember whether merging the two together leaves them as they are."""
        if self.n_pairs >= MOST_PAIRS:
            self.pairs.clear()
            self.n_pairs = 0
        self.n_pairs += 1
        found = self.merged(before + piece) == ([before, piece] if before else [piece])
        self.pairs[before][piece] = found
        return found

    def pieces(self, word: str) -> list[str]:
        """The pieces of one word, found by longest matches and stepping back."""
        longest = [1] * len(word)  # a character that is no piece stands alone
        for last, length in self.matcher.iter(word):
            longest[last - length + 1] = length  # longer matches end later
        failed = bytearray(len(word) + 1)
        pairs, shorter = self.pairs, self.shorter
        out: list[str] = []
        before, start, piece = "", 0, word[: longest[0]]
        while True:
            checked = pairs[before]
            while piece:
                if not failed[start + len(piece)]:
                    fits = checked.get(piece)
                    if fits or fits is None and self.fits(before, piece):
                        break
                piece = shorter.get(piece)
            if piece:
                out.append(piece)
                start += len(piece)
                if start == len(word):
                    return out
                before, piece = piece, word[start : start + longest[start]]
            else:
                failed[start] = 1
                piece = out.pop()
                start -= len(piece)
                before = out[-1] if out else ""

    def encoded(self, word: str) -> bytes:
        """Packed ids of one word."""
        return b"".join([self.packed.get(piece) or self.as_bytes(piece) for piece in self.pieces(word)])

    def as_bytes(self, character: str) -> bytes:
        """Packed ids of the byte pieces of a character outside the vocabulary."""
        return np.array([self.byte_ids[b] for b in character.encode()], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Begin id, the text's ids and end id, packed as little-endian unsigned 32-bit integers."""
        words = self.words.findall(self.model.normalize(text))
        return b"".join([self.begin, *self.known.all(words), self.end])

    def decode(self, packed: bytes) -> str:
        return self.model.decode(np.frombuffer(packed, "<u4").tolist())


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """One encoder per Python worker and model."""
    return PieceEncoder(model_file)


def encode_pieces(text: Column, model_file: str | None = None) -> Column:
    """Ids of each text with begin and end id, packed as little-endian unsigned 32-bit integers.

    A null text is encoded as an empty one: its begin and end id.
    """
    path = model_file or default_model()

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        own = encoder(path)
        return pd.Series([own.encode(t or "") for t in texts], dtype=object)

    return encode(text)


def decode_pieces(packed: Column, model_file: str | None = None) -> Column:
    """The text of packed ids; null stays null."""
    path = model_file or default_model()

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        own = encoder(path)
        return pd.Series([None if r is None else own.decode(r) for r in rows], dtype=object)

    return decode(packed)


def round_trip(text: Column, model_file: str | None = None) -> Column:
    """Struct of each text's packed ids and of the text they decode to, in one pass."""
    path = model_file or default_model()

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        own = encoder(path)
        ids = [own.encode(t or "") for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [own.decode(i) for i in ids]})

    return both(text)
