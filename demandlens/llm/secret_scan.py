"""Credentials in text: exact rules, and strings that a tokenizer finds random."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,stop:int>>"

#: How the vocabulary's byte-pair merges expect text to be cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_KEYWORDS = ("pass", "secret", "token", "api")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
#: Lengths of common digests in hexadecimal digits: 128 to 512 bits.
_DIGESTS = {32, 40, 56, 64, 96, 128}
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_HEX_WORD = re.compile(r"[0-9a-fA-F]+")


def vocabulary_path(path: str | None = None) -> str:
    """The rank file to use: ``path``, or the multilingual one in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def is_known_form(word: str) -> bool:
    """Whether a long string is a digest, a UUID, a number or a name made of words."""
    if _UUID.fullmatch(word) or _HEX_WORD.fullmatch(word) and len(word) in _DIGESTS:
        return True
    parts = re.split(r"[+/_=-]+", word)
    return all(p.isdigit() or p.isalpha() and (p.islower() or p.isupper() or p.istitle()) for p in parts if p)


def find_secrets(text: str | None, encoding: tiktoken.Encoding, chars_per_token: float) -> list[tuple[str, int, int]]:
    """The secrets of a text as (kind, start, stop), by start and kind."""
    if not text:
        return []
    found = []
    folded = text.lower()
    if any(k in folded for k in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    ruled, at, reached = sorted((a, b) for _, a, b in found), 0, 0
    for m in _CANDIDATE.finditer(text):
        start, stop = m.span()
        # Both run by start, so the rules' spans before this one's end are looked at once.
        while at < len(ruled) and ruled[at][0] < stop:
            reached = max(reached, ruled[at][1])
            at += 1
        if reached > start or is_known_form(m[0]):
            continue
        if len(m[0]) < chars_per_token * len(encoding.encode_ordinary(m[0])):
            found.append(("random", start, stop))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(spark: SparkSession, text: Column | str, vocabulary: str | None = None,
            chars_per_token: float = 2.0) -> Column:
    """The secrets in a text column, as an array of (kind, start, stop).

    Rules find assigned passwords and keys (``assign``), access key ids
    (``access``) and long runs of hexadecimal digits (``hex``).  Other long
    strings are ``random`` if the tokenizer needs a token for fewer than
    ``chars_per_token`` characters, unless they are known digests or identifiers.
    Places count code points, the end excluded.  Null and empty texts have none.
    The rank file is read here and sent to the tasks; it is about a megabyte.
    """
    with open(vocabulary_path(vocabulary), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        encoding = _encoding(ranks.value)
        return pd.Series([[dict(zip(("kind", "start", "stop"), s)) for s in
                           find_secrets(t, encoding, chars_per_token)] for t in texts], dtype=object)

    return scan(text)
