"""Finding secrets: known forms by pattern, and random strings by token efficiency.

A vocabulary built from ordinary text packs words into few tokens, but cuts
random strings into pieces of one or two characters. So a string that gets few
characters per token is likely a key or password. Digests are left out: they
look random too, but give nothing away. So are identifiers, whose underscores
and capitals cost many tokens, if the words in them are ordinary ones.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.llm.words import SPLIT

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE = 6
# Strings to judge by their tokens.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Written-out digests in hexadecimal or as a UUID.
DIGEST = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
)
NUMBER = re.compile(r"[0-9+/_=-]+")
# The form of names and paths: words of two letters or more with at most a short number behind each.
IDENTIFIER = re.compile(r"(?:[+/_=-]*+(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)[0-9]{0,4}+)++[+/_=-]*+")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MAX_CHARS_PER_TOKEN = 2.0

RESULT = "n_assign bigint, n_access bigint, n_hex bigint, n_random bigint, base_spans string, spans string"


def default_ranks() -> str:
    """The byte-pair ranks in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def vocabulary(ranks_file: str) -> tiktoken.Encoding:
    """One vocabulary per Python worker and file."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def looks_random(string: str, tokens: tiktoken.Encoding) -> bool:
    if DIGEST.fullmatch(string) or NUMBER.fullmatch(string):
        return False
    if len(string) > MAX_CHARS_PER_TOKEN * len(tokens.encode_ordinary(string)):
        return False
    return not IDENTIFIER.fullmatch(string) or not has_ordinary_words(string, tokens)


def has_ordinary_words(name: str, tokens: tiktoken.Encoding) -> bool:
    """Whether the words of a name get many characters per token, each written as it is most common."""
    words = WORD.findall(name)
    fewest = sum(min(len(tokens.encode_ordinary(form)) for form in (w, w.lower(), " " + w.lower())) for w in words)
    return sum(map(len, words)) > MAX_CHARS_PER_TOKEN * fewest


def find_secrets(text: str, tokens: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, sorted; ends are exclusive."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted(found)
    k = at = 0
    for m in CANDIDATE.finditer(text):
        at, parts = max(at, m.start()), []  # what the known spans leave of the candidate
        while k < len(known) and known[k][0] < m.end():
            parts.append((at, known[k][0]))
            at = max(at, known[k][2])
            k += 1
        for start, end in [*parts, (at, m.end())]:
            if CANDIDATE.fullmatch(text, start, end) and looks_random(text[start:end], tokens):
                found.append((start, 3, end))
    return sorted(found)


def written(spans: list[tuple[int, int, int]]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secrets(text: Column, ranks_file: str | None = None) -> Column:
    """Struct of RESULT for each text: a count per kind and the spans in code points.

    Each pattern's spans do not overlap, but those of different patterns may.
    Where a pattern's span covers part of a string, only the rest is judged as a
    random one. A null text is read as an empty one and has no secrets.
    """
    path = ranks_file or default_ranks()

    @F.pandas_udf(RESULT)
    def each(texts: pd.Series) -> pd.DataFrame:
        tokens, rows = vocabulary(path), []
        for text in texts:
            spans = find_secrets(text or "", tokens)
            counts = [sum(kind == k for _, kind, _ in spans) for k in range(len(KINDS))]
            rows.append((*counts, written([s for s in spans if s[1] < 3]), written(spans)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    return each(text)
