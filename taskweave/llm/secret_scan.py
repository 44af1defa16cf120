"""Secret scans: known forms, and a battery of randomness tests.

Keys and passwords of known form are found by pattern.  For the rest, every
long token is read in the encoding that its characters suggest, and three tests
ask whether its symbols could have been drawn at random: chi-squared
uniformity over the alphabet, runs above and below the middle of it, and serial
correlation.  A token that passes is then judged by how much likelier a random
draw makes it than ordinary text does, whose pairs of characters are counted
over the corpus.  The longer a token, the clearer this ratio; the corpus-wide
share of false finds is held down by the Benjamini-Hochberg rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import erfc, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave.llm.text import chunks, raw_bytes, runs

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
MIN_ASSIGN, MIN_ACCESS, MIN_HEX, MIN_RANDOM = 6, 20, 24, 20
#: Kinds of secrets, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

#: Least joint p-value of the three tests for a token to count as random.
MIN_BATTERY = 0.01
#: Accepted share of ordinary tokens among those reported as random.
FALSE_SHARE = 0.01
#: Percentage of each letter, a to z, in English text: the start of the counts,
#: which matters only for small corpora.
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4,
           6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074)
#: Weight of that start, and of single characters against pairs, in characters.
PRIOR = 200
#: p-values are counted in steps of a tenth of a power of ten.
STEPS = 400

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_UPPER, _LOWER = (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122)
_HEX = _DIGIT | ((_BYTES >= 97) & (_BYTES <= 102))
_EXTRA = np.isin(_BYTES, list(b"+/-_"))
_TOKEN = _DIGIT | _UPPER | _LOWER | _EXTRA


def _alphabet(symbols: str) -> np.ndarray:
    """Place of every byte in an alphabet; -1 if it is not part of it."""
    places = np.full(256, -1)
    places[list(symbols.encode())] = np.arange(len(symbols))
    return places


_AZ = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BASE64 = _alphabet(_AZ + _AZ.lower() + "0123456789+/")
_BASE64[list(b"-_")] = 62, 63
#: Encodings from the narrowest alphabet to the widest.
ENCODINGS = (
    _alphabet("0123456789"), _alphabet("0123456789abcdef"), _alphabet("0123456789ABCDEF"),
    _alphabet(_AZ.lower()), _alphabet(_AZ), _alphabet(_AZ + "234567"),
    _alphabet(_AZ.lower() + "0123456789"), _alphabet(_AZ + _AZ.lower() + "0123456789"), _BASE64)


#: Number of every byte that tokens are made of; 0 stands for all others.
_SYMBOL = np.where(_TOKEN, np.cumsum(_TOKEN), 0)
SYMBOLS = int(_SYMBOL.max()) + 1
_TO_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a symbol follows another, outside long tokens."""
    total = np.zeros(SYMBOLS * SYMBOLS, np.int64)
    for batch in chunks(batches):
        data, offsets = raw_bytes(batch.column("text"))
        starts, ends = runs(_TOKEN[data], offsets)
        long = ends - starts >= MIN_RANDOM
        edges = np.zeros(len(data) + 1, np.int64)
        edges[starts[long]], edges[ends[long]] = 1, -1
        ordinary = np.cumsum(edges)[:-1] == 0
        ordinary[offsets[(offsets > 0) & (offsets <= len(data))] - 1] = False
        pairs = _SYMBOL[data[:-1]] * SYMBOLS + _SYMBOL[data[1:]]
        total += np.bincount(pairs[ordinary[:-1] & ordinary[1:]], minlength=len(total))
    yield pa.RecordBatch.from_pydict({"pair": np.flatnonzero(total), "times": total[total > 0]})


def ordinary_text(docs: DataFrame) -> np.ndarray:
    """Log of the chance of every symbol (column) after every other (row) in the
    ordinary text of ``docs``.  The table has the same size for every corpus."""
    counts = docs.select("text").mapInArrow(_count_pairs, "pair long, times long")
    pairs = np.zeros(SYMBOLS * SYMBOLS)
    for r in counts.groupBy("pair").agg(F.sum("times").alias("times")).collect():
        pairs[r.pair] = r.times
    pairs = pairs.reshape(SYMBOLS, SYMBOLS)
    start = np.full(256, 0.001)
    start[_LOWER], start[_UPPER] = np.array(LETTERS) / 125, np.array(LETTERS) / 4000
    single = np.concatenate([[0.17], start[_TOKEN]])
    single = pairs.sum(axis=0) + PRIOR * single / single.sum()
    return np.log((pairs + PRIOR * single / single.sum()) / (pairs.sum(axis=1, keepdims=True) + PRIOR))


def _tail(z: np.ndarray) -> np.ndarray:
    """Chance that a standard normal variable exceeds ``z``."""
    return np.array([0.5 * erfc(x / sqrt(2)) for x in z])


def _chi_tail(x: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Upper tail of the chi-squared distribution (Wilson-Hilferty)."""
    spread = 2 / (9 * freedom)
    return _tail((np.cbrt(x / freedom) - 1 + spread) / np.sqrt(spread))


def randomness(tokens: list[bytes], text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two values per token: the p-value of the three tests together under
    "drawn at random from its alphabet", and the log of how much likelier such a
    draw makes it than ordinary text (``text``, see ``ordinary_text``) does.

    Ordinary text reaches a ratio of r with a chance of at most 1 / r.  Tokens
    without small letters are compared with text in small letters, so that words
    in capitals count as words.
    """
    lengths = np.array([len(t) for t in tokens])
    owner = np.repeat(np.arange(len(tokens)), lengths)
    data = np.frombuffer(b"".join(tokens), np.uint8)
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    values, size = np.zeros(len(data)), np.zeros(len(tokens))
    for places in reversed(ENCODINGS):
        fits = np.minimum.reduceat(places[data], first) >= 0
        values[fits[owner]], size[fits] = places[data][fits[owner]], places.max() + 1

    counts = np.bincount(owner * 64 + values.astype(np.int64), minlength=64 * len(tokens)).reshape(-1, 64)
    uneven = (counts.astype(float) ** 2).sum(axis=1) * size / lengths - lengths
    even = _chi_tail(uneven, size - 1)

    high = values * 2 >= size[owner]
    same_token = owner[1:] == owner[:-1]
    n_runs = 1 + np.bincount(owner[1:][same_token & (high[1:] != high[:-1])], minlength=len(tokens))
    above = np.bincount(owner, high, len(tokens))
    product = 2 * above * (lengths - above)
    spread = np.sqrt(np.maximum(product * (product - lengths) / (lengths ** 2 * (lengths - 1.0)), 1e-9))
    mixed = 2 * _tail(np.abs(n_runs - product / lengths - 1) / spread)

    centred = values - (np.bincount(owner, values, len(tokens)) / lengths)[owner]
    follow = np.bincount(owner[1:][same_token], (centred[1:] * centred[:-1])[same_token], len(tokens))
    power = np.maximum(np.bincount(owner, centred ** 2, len(tokens)), 1e-9)
    free = 2 * _tail(np.abs(follow / power) * np.sqrt(lengths))

    joint = -2 * sum(np.log(np.maximum(p, 1e-300)) for p in (even, mixed, free))
    battery = _chi_tail(joint, np.full(len(tokens), 6.0))

    small = np.bincount(owner, _LOWER[data], len(tokens)) > 0
    symbols = _SYMBOL[np.where(small[owner], data, _TO_LOWER[data])]
    before = np.concatenate([[0], symbols[:-1]])
    before[first] = 0
    ratio = -np.bincount(owner, text[before, symbols], len(tokens)) - lengths * np.log(size)
    return battery, ratio - log(len(ENCODINGS))


def _random_tokens(data: np.ndarray, offsets: np.ndarray, text: np.ndarray,
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Start, end and step of the p-value of every long token (0: not random),
    and the number of all tokens."""
    starts, ends = runs(_TOKEN[data], offsets)
    tokens = len(starts)
    long = ends - starts >= MIN_RANDOM
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return starts, ends, starts, tokens
    battery, ratio = randomness([data[a:b].tobytes() for a, b in zip(starts, ends)], text)
    steps = np.clip(ratio * 10 / log(10), 0, STEPS).astype(np.int64)
    return starts, ends, np.where(battery >= MIN_BATTERY, steps, 0), tokens


def _count_steps(text: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STEPS + 1, np.int64)
        for batch in chunks(batches):
            steps, tokens = _random_tokens(*raw_bytes(batch.column("text")), text)[2:]
            total += np.bincount(steps, minlength=STEPS + 1)
            total[0] += tokens - len(steps)
        yield pa.RecordBatch.from_pydict({"step": np.flatnonzero(total), "tokens": total[total > 0]})

    return count


def false_discovery_step(docs: DataFrame, text: np.ndarray) -> int:
    """Least step of a p-value that is reported, by the Benjamini-Hochberg
    rule over every token of ``docs``.  Short tokens count as tested, since
    ordinary text had the chance to go on in each of them."""
    counts = docs.select("text").mapInArrow(_count_steps(text), "step long, tokens long")
    found = {r.step: r.tokens for r in counts.groupBy("step").agg(F.sum("tokens").alias("tokens")).collect()}
    tested, passed, least = sum(found.values()), 0, STEPS + 1
    for step in range(STEPS, 0, -1):
        passed += found.get(step, 0)
        if passed and 10 ** (-step / 10) <= FALSE_SHARE * passed / tested:
            least = step
    return least


def _scan(docs: DataFrame, redact: str | None):
    text = ordinary_text(docs)
    least = false_discovery_step(docs, text)

    def spans(data: np.ndarray, offsets: np.ndarray) -> Iterator[list[tuple[int, int, int]]]:
        """Start, kind and end (in bytes) of the secrets of each text."""
        buffer = data.tobytes()
        starts, ends = runs(_HEX[data], offsets)
        fits = ends - starts >= MIN_HEX
        hexes = list(zip(starts[fits].tolist(), ends[fits].tolist()))
        starts, ends, steps, _ = _random_tokens(data, offsets, text)
        randoms = list(zip(starts[steps >= least].tolist(), ends[steps >= least].tolist()))
        h = r = 0
        for begin, end in zip(offsets.tolist(), offsets[1:].tolist()):
            found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(buffer, begin, end)
                     if m.end(2) - m.start(2) >= MIN_ASSIGN]
            found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(buffer, begin, end)
                      if m.end() - m.start() >= MIN_ACCESS]
            while h < len(hexes) and hexes[h][0] < end:
                found.append((hexes[h][0], 2, hexes[h][1]))
                h += 1
            known = list(found)
            while r < len(randoms) and randoms[r][0] < end:
                a, b = randoms[r]
                if all(b <= x or y <= a for x, _, y in known):
                    found.append((a, 3, b))
                r += 1
            yield sorted(found)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = raw_bytes(batch.column("text"))
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            secrets, texts = [], []
            for i, found in enumerate(spans(data, offsets)):
                if redact is None:
                    zero = points[offsets[i]]
                    secrets.append([{"kind": KINDS[k], "start": int(points[a] - zero), "end": int(points[b] - zero)}
                                    for a, k, b in found])
                elif found:
                    out, at = [], offsets[i]
                    for a, _, b in found:
                        if a >= at:
                            out += [data[at:a].tobytes(), redact.encode()]
                        at = max(at, b)
                    texts.append(b"".join([*out, data[at:offsets[i + 1]].tobytes()]).decode())
                else:
                    texts.append(batch.column("text")[i].as_py())
            columns = {c: batch.column(c) for c in batch.schema.names}
            if redact is None:
                del columns["text"]
                columns["secrets"] = pa.array(secrets, pa.list_(pa.struct(
                    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}.items())))
            else:
                columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return scan


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``secrets`` in place of ``text``: an array of
    structs (kind, start, end), by start, in code points, end exclusive.

    Found per kind, from left to right without overlaps: assign (a value of
    6 or more characters given to a name like password), access (access key
    ids of 20 or more), hex (24 or more digits).  Tokens that look random and
    overlap none of these follow as random.  NULL and empty texts hold none;
    rows are scanned one by one, so repeated rows get equal results.  A column
    of ``docs`` that is itself called ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    rest = [f for f in docs.schema.fields if f.name != "text"]
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest)
    return docs.mapInArrow(_scan(docs, None),
                           f"{kinds}secrets array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``."""
    return docs.mapInArrow(_scan(docs, mark), docs.schema)


def span_list(secrets: Column) -> Column:
    """Secrets as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
