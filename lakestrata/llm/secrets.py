"""Finds passwords, keys and other secrets in texts, and where they stand.

Four kinds of span are found:

* ``assign``: a name such as ``password`` or ``api_key`` with the value it is set to;
* ``access``: access key ids that begin with ``AKIA``;
* ``hex``: 24 lower-case hexadecimal digits or more;
* ``random``: other strings that look random. A byte-pair vocabulary writes words and
  code in long tokens but random characters in short ones, so few characters per
  token give such strings away. Digests of known lengths, UUIDs, dates, paths and
  plain numbers also take many tokens, and are left out first.

Spans count code points, the end exclusive. Those of one kind never overlap, and
``random`` ones overlap none of the others.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakestrata.llm.words import sliced

KINDS = ("assign", "access", "hex", "random")
#: Random strings in letters and digits have 1.0 to 1.9 characters per token, words and code 2 and more.
RANDOM_RATIO = 1.9
#: Shorter strings are too few tokens to tell.
RANDOM_CHARS = 20

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_CANDIDATE = re.compile(f"[A-Za-z0-9+/_=-]{{{RANDOM_CHARS},}}")
#: Hexadecimal digits in MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
_DIGEST_CHARS = (32, 40, 56, 64, 96, 128)
_HEX_ONLY = re.compile("[0-9A-Fa-f]+")
_INTEGRITY = re.compile("sha(256|384|512)-[A-Za-z0-9+/]+=*")
_UUID = re.compile("[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Dates, phone numbers and paths consist of short parts or words; a random string has a long part that is neither.
_LONG_PART = re.compile("[A-Za-z0-9]{8,}")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: How split points of text into pieces are chosen in the vocabulary's tokenizer.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer strings are encoded in parts of so many characters.
_ENCODED_CHARS = 1000


def read_ranks(vocabulary: str) -> dict[bytes, int]:
    """Tokens and their ranks from a ``.tiktoken`` file."""
    with open(vocabulary, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def known_identifier(text: str) -> bool:
    """Whether ``text`` is a digest, a UUID, a date, a path, a number or a single word, which are no secrets."""
    if _HEX_ONLY.fullmatch(text) and len(text) in _DIGEST_CHARS or _INTEGRITY.fullmatch(text):
        return True
    return _UUID.fullmatch(text) is not None or all(_WORD.fullmatch(part) for part in _LONG_PART.findall(text))


def characters_per_token(encoding: tiktoken.Encoding, text: str) -> float:
    parts = (text[k : k + _ENCODED_CHARS] for k in range(0, len(text), _ENCODED_CHARS))
    return len(text) / sum(len(encoding.encode_ordinary(part)) for part in parts)


def _spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end in found)
    at = 0
    for m in _CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        free = at == len(taken) or taken[at][0] >= m.end()
        if free and not known_identifier(m.group()) and characters_per_token(encoding, m.group()) < RANDOM_RATIO:
            found.append(("random", *m.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``secrets``, the spans found in ``text`` by their start, then in the order of ``KINDS``.

    ``vocabulary`` names a ``.tiktoken`` rank file, which is read here. A column of ``docs``
    named ``secrets`` is replaced. A NULL or empty text has no spans.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    docs = docs.drop("secrets")
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    kept = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=_PIECES, mergeable_ranks=ranks.value, special_tokens={})
        for batch in sliced(batches):
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in _spans(text or "", encoding)] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kept)], [*batch.schema.names, "secrets"])

    return docs.mapInArrow(scan, T.StructType([*docs.schema, T.StructField("secrets", T.ArrayType(span))]))
