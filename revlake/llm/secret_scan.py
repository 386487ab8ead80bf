"""Find secrets in texts: by written rules, and by how random a string looks.

Three rules find assigned values (``password = ...``), access key ids and long
runs of hexadecimal digits.  Further secrets are strings that a character
Markov model of random strings explains better than one of ordinary
identifiers does.  Both models are tables of neighbouring characters, counted
from labelled strings.

Null and empty texts have no secrets.  Positions count code points, ends
exclusive.  Rows are judged one by one, so repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Kinds of spans in the order in which those that start together are listed.
KINDS = ("assign", "access", "hex", "random")

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
SHORTEST_VALUE = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Shorter strings give the models too little to tell them apart.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Log-likelihood ratio from which a string counts as random: ordinary strings are some 100,000 times as common.
LEAST_RATIO = 12.0

SAMPLE_DOCUMENTS = 5_000

_CODES = np.full(128, -1, np.int64)
_CODES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(len(ALPHABET))


def labelled_strings(documents: DataFrame, documents_used: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Strings (string, random) to fit the models on, from about ``documents_used`` of ``documents`` (text).

    Ordinary strings are the longer words of the texts.  Random ones are what
    the rules for keys and digits find, and digests of the texts, mostly written
    in base 64.
    """
    texts = documents.select(F.col("text").cast("string")).where("text <> ''")
    total = texts.count()
    if total > documents_used:
        texts = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * documents_used // total)
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(f"({CANDIDATE.pattern.replace('16', '8')})"))).alias("string"))
    words = words.select("string", F.col("string").rlike(f"^({ACCESS_KEY.pattern}|{HEX.pattern})$").alias("random"))
    digests = F.transform(F.sequence(F.lit(0), F.lit(15)), lambda i: F.sha2(F.concat(i.cast("string"), "text"), 256))
    made = F.transform(digests, lambda digest, i: F.when(i == 0, digest).otherwise(F.base64(F.unhex(digest))))
    made = texts.select(F.explode(made).alias("string"), F.lit(True).alias("random"))
    return words.union(made)


class Model:
    """Log-likelihood ratio, random against ordinary, of every pair of neighbouring characters."""

    def __init__(self, ratios: np.ndarray):
        self.ratios = ratios

    def score(self, strings: list[str]) -> np.ndarray:
        """Sum of the ratios of each string's distinct pairs: a repeated pair is no further evidence.

        So a long run of one character, or of one pattern, doesn't pass for random.
        """
        if not strings:
            return np.zeros(0)
        codes = _CODES[np.frombuffer("".join(strings).encode("ascii"), np.uint8)]
        owner = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
        within = owner[1:] == owner[:-1]
        size = len(ALPHABET) ** 2
        pairs = np.unique((owner[1:] * size + codes[:-1] * len(ALPHABET) + codes[1:])[within])
        return np.bincount(pairs // size, self.ratios[pairs % size], len(strings))


def fit(samples: DataFrame) -> Model:
    """Count neighbouring characters in ``samples`` (string, random); what reaches the driver is bounded by the alphabet."""
    at = F.sequence(F.lit(1), F.char_length("string") - 1)
    pairs = samples.where("char_length(string) > 1 and random is not null").select(
        "random", F.explode(F.transform(at, lambda i: F.substring("string", i, F.lit(2)))).alias("pair")
    )
    counts = np.ones((2, len(ALPHABET), len(ALPHABET))) / 2  # half a sighting each, so that no pair is impossible
    known = pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).groupBy("random", "pair").count()
    for row in known.collect():
        counts[int(row["random"]), ALPHABET.index(row["pair"][0]), ALPHABET.index(row["pair"][1])] += row["count"]
    ordinary, random = np.log(counts / counts.sum(axis=2, keepdims=True))
    return Model((random - ordinary).ravel())


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) that the written rules find; kind is an index into ``KINDS``."""
    spans = []
    low = text.lower()
    if any(name in low for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def find_secrets(model: Model, text: Column) -> Column:
    """Array of the text's secrets (kind, start, end) by start, then in the order of ``KINDS``.

    A string that looks random is added unless a span of the rules covers it.
    """

    def spans_of(texts: list[str]) -> list[list[dict]]:
        ruled = [rule_spans(t) for t in texts]
        found = [(i, m) for i, t in enumerate(texts) for m in CANDIDATE.finditer(t)]
        for (i, m), ratio in zip(found, model.score([m[0] for _, m in found])):
            if ratio >= LEAST_RATIO and not any(start <= m.start() and m.end() <= end for start, kind, end in ruled[i] if kind < 3):
                ruled[i].append((m.start(), 3, m.end()))
        return [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)] for spans in ruled]

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind string, start int, end int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(spans_of([t.as_py() or "" for t in texts]), kind)

    return scan(F.coalesce(text.cast("string"), F.lit("")))
