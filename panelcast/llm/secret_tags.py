"""Finding credentials in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find assigned secrets, access keys and long hexadecimal strings. A linear-chain conditional
random field then tags tokens as the begin, the inside or the outside of a secret, from their shape,
their neighbouring words and what the rest of the text looks like, and Viterbi decoding picks the best
tags of a whole chain. It learns from documents whose secrets the patterns know, without being shown
the patterns, so it also recognises secrets that are written differently.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "tagged")
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

SAMPLE_DOCS = 20_000
"""The tagger learns from about so many whole documents, drawn over the whole table."""
MIN_TOKEN = 8
EPOCHS, RATE, SHRINK = 12, 0.3, 1e-4

OUTSIDE, BEGIN, INSIDE = range(3)
ALPHABET = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-")
# Words that announce a credential.
KEY_WORDS = frozenset("""access api apikey auth authorization aws bearer client credential credentials key login passphrase passwd
password private pwd secret signature token""".split())
_DIGITS = re.compile(r"[0-9]+")
_OPENER = re.compile(rf"[:=]+>?|(?<![^\W\d_])(?:{'|'.join(sorted(KEY_WORDS, key=len, reverse=True))})(?![^\W\d_])", re.I)
_VALUE = re.compile(r"[^\s\"'`]+")
NEAR_TOKENS, NEAR_CHARS = 3, 4
"""So many tokens after a key word or an assignment sign may be a secret, with so few characters between them."""
_BEFORE = re.compile(r"([^\W\d_]+)[\W_]*\Z")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the secrets that the fixed patterns find, by start, then kind."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def announced_tokens(text: str) -> list[tuple[int, int]]:
    """The tokens that follow a key word or an assignment sign, whatever they are made of.

    They end at white space or a quote, without the punctuation that closes a clause.
    """
    tokens: list[tuple[int, int]] = []
    end = 0
    for opener in _OPENER.finditer(text):
        if opener.start() < end:
            continue
        at, signed = opener.end(), opener[0][0] in ":="
        for _ in range(NEAR_TOKENS):
            value = _VALUE.search(text, at, at + NEAR_CHARS + 1)
            if not value:
                break
            value = _VALUE.match(text, value.start())
            # What announces the next value is none itself; a value right after a sign may hold signs.
            if not signed and _OPENER.search(value[0]):
                break
            if size := len(value[0].rstrip(".,;:)]}>")):
                tokens.append((value.start(), value.start() + size))
            at = end = value.end()
            signed = False
    return tokens


def token_chains(text: str) -> list[list[tuple[int, int]]]:
    """Tokens that may be (part of) a secret, as chains of neighbours.

    These are all tokens near a key word or an assignment sign and, anywhere else, whole runs of letters,
    digits and ``+/=_-`` with a digit in them and eight characters or more.
    """
    tokens = announced_tokens(text)
    announced, following, end = len(tokens), 0, 0
    for digits in _DIGITS.finditer(text):
        if digits.start() < end:
            continue
        while following < announced and tokens[following][1] <= digits.start():
            following += 1
        if following < announced and tokens[following][0] <= digits.start():
            end = tokens[following][1]
            continue
        start, last = digits.start(), max(end, tokens[following - 1][1] if following else 0)
        while start > last and text[start - 1] in ALPHABET:
            start -= 1
        end, limit = digits.end(), tokens[following][0] if following < announced else len(text)
        while end < limit and text[end] in ALPHABET:
            end += 1
        if end - start >= MIN_TOKEN:
            tokens.append((start, end))
    chains: list[list[tuple[int, int]]] = []
    for start, end in sorted(tokens):
        if chains and start - chains[-1][-1][1] <= 1:
            chains[-1].append((start, end))
        else:
            chains.append([(start, end)])
    return chains


def token_features(text: str, chain: list[tuple[int, int]], text_features: list[str]) -> list[list[str]]:
    """The features of each token of a chain."""
    out = []
    for i, (start, end) in enumerate(chain):
        token = text[start:end]
        digits = sum(c.isdigit() for c in token)
        kinds = "".join(k for k, there in (("d", digits), ("l", re.search("[a-z]", token)), ("u", re.search("[A-Z]", token)),
                                           ("s", re.search("[^A-Za-z0-9]", token))) if there)
        turns = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))
        length = f"length={min((end - start).bit_length() * 2 + ((end - start) >> max(0, (end - start).bit_length() - 2) & 1), 16)}"
        before = _BEFORE.search(text[max(0, start - 40):start])
        gap = text[max(0, start - 3):start]
        key = "key" if before and before[1].lower() in KEY_WORDS else "word"
        sign = "=" if "=" in gap or ":" in gap else " "
        features = ["any", length, f"{sign} {key}", f"{length} {sign} {key}", f"kinds={kinds}", f"turns={min(turns, 12) // 3}", f"digits={4 * digits // len(token)}",
                    f"before={key}", f"gap={sign}{'q' if gap[-1:] in tuple('\"`') + (chr(39),) else ''}",
                    f"after={text[end:end + 1] if text[end:end + 1] in tuple('@.:') else ''}", f"{length} {kinds}",
                    f"{kinds} {min(turns, 12) // 3} {key}"]
        out.append(features + text_features + ([f"place={min(i, 2)}"] if len(chain) > 1 else []))
    return out


def text_features(text: str) -> list[str]:
    """What the text as a whole tells about its tokens."""
    marks = sum(text.count(c) for c in "={};")
    return [f"code={0 if not marks else 1 if marks * 200 < len(text) else 2}"]


@dataclass
class ChainTagger:
    """A linear-chain conditional random field over three tags."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)
    moves: np.ndarray = field(default_factory=lambda: np.zeros((4, 3)))
    """Scores of a tag after another; the last row is the start of a chain."""

    ALLOWED = np.array([[0, 0, -np.inf], [0, 0, 0], [0, 0, 0], [0, 0, -np.inf]])

    def scores(self, chain: list[list[str]]) -> np.ndarray:
        none = np.zeros(3)
        return np.array([sum((self.weights.get(f, none) for f in features), none) for features in chain])

    def decode(self, chain: list[list[str]]) -> list[int]:
        """The best tags of the chain (Viterbi)."""
        scores, moves = self.scores(chain), self.moves + self.ALLOWED
        best, back = scores[0] + moves[3], []
        for score in scores[1:]:
            ways = best[:, None] + moves[:3]
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        tags = [int(best.argmax())]
        for came_from in reversed(back):
            tags.append(int(came_from[tags[-1]]))
        return tags[::-1]

    def expected(self, chain: list[list[str]]) -> tuple[np.ndarray, np.ndarray, float]:
        """Probabilities of the tags at each place, expected moves, and the log of the partition sum."""
        scores, moves = self.scores(chain), self.moves + self.ALLOWED
        forward = [scores[0] + moves[3]]
        for score in scores[1:]:
            forward.append(np.logaddexp.reduce(forward[-1][:, None] + moves[:3], axis=0) + score)
        backward = [np.zeros(3)]
        for score in scores[:0:-1]:
            backward.append(np.logaddexp.reduce(moves[:3] + score + backward[-1], axis=1))
        backward.reverse()
        total = np.logaddexp.reduce(forward[-1])
        places = np.exp(np.array(forward) + np.array(backward) - total)
        counts = np.zeros((4, 3))
        counts[3] = places[0]
        for i in range(1, len(chain)):
            counts[:3] += np.exp(forward[i - 1][:, None] + moves[:3] + scores[i] + backward[i] - total)
        return places, counts, float(total)

    @classmethod
    def fit(cls, chains: list[tuple[list[list[str]], list[int]]]) -> "ChainTagger":
        """Maximise the likelihood of (features, tags); equal chains are learned from as one, weighted."""
        tagger = cls()
        grouped: dict[tuple, int] = defaultdict(int)
        for features, tags in chains:
            grouped[tuple(map(tuple, features)), tuple(tags)] += 1
        if not any(tag for _, tags in grouped for tag in tags):
            return tagger
        examples = sorted(grouped.items())
        seen: dict[str, np.ndarray] = defaultdict(lambda: np.full(3, 1e-8))
        seen_moves, random = np.full((4, 3), 1e-8), np.random.default_rng(0)
        for _ in range(EPOCHS):
            for at in random.permutation(len(examples)):
                (features, tags), times = examples[at]
                places, counts, _ = tagger.expected(features)
                weight = min(times, 20)
                gradient = -places
                gradient[np.arange(len(tags)), tags] += 1
                change = -counts
                for before, tag in zip((3, *tags), tags):
                    change[before, tag] += 1
                seen_moves += (weight * change) ** 2
                tagger.moves += RATE * weight * change / np.sqrt(seen_moves)
                for names, step in zip(features, gradient * weight):
                    for name in names:
                        seen[name] += step ** 2
                        old = tagger.weights.get(name, np.zeros(3))
                        tagger.weights[name] = old * (1 - SHRINK) + RATE * step / np.sqrt(seen[name])
        return tagger


def tagged_spans(text: str, tagger: ChainTagger) -> list[tuple[int, int]]:
    """Secrets that the tagger finds."""
    spans: list[tuple[int, int]] = []
    if not tagger.weights or not (chains := token_chains(text)):
        return spans
    whole = text_features(text)
    for chain in chains:
        for (start, end), tag in zip(chain, tagger.decode(token_features(text, chain, whole))):
            if tag == BEGIN:
                spans.append((start, end))
            elif tag == INSIDE:
                spans[-1] = (spans[-1][0], end)
    return spans


def secret_spans(text: str, tagger: ChainTagger) -> list[tuple[int, int, int]]:
    """All secrets: those of the patterns, and tagged ones that do not overlap them."""
    known = pattern_spans(text)
    more = [(a, b, 3) for a, b in tagged_spans(text, tagger) if not any(a < end and start < b for start, end, _ in known)]
    return sorted(known + more, key=lambda s: (s[0], s[2]))


def fit_tagger(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ChainTagger:
    """Learn from a bounded sample of documents, tagged by the fixed patterns. Without secrets, it tags none."""
    share = min(1.0, sample_docs / max(docs.count(), 1))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) < share * (1 << 30))

    def label(batches):
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                chains = token_chains(text or "")
                known = pattern_spans(text) if chains else []
                whole = text_features(text or "")
                for chain in chains:
                    tags, last = [], None
                    for start, end in chain:
                        own = next((s for s in known if start < s[1] and s[0] < end), None)
                        tags.append(OUTSIDE if own is None else INSIDE if own == last else BEGIN)
                        last = own
                    rows.append({"features": token_features(text, chain, whole), "tags": tags})
            yield pa.RecordBatch.from_pylist(rows, schema=layout)

    layout = pa.schema([("features", pa.list_(pa.list_(pa.string()))), ("tags", pa.list_(pa.int32()))])
    chains = drawn.select(F.col("text").cast("string")).mapInArrow(label, "features array<array<string>>, tags array<int>")
    return ChainTagger.fit([(row["features"], row["tags"]) for row in chains.collect()])


def find_secrets(docs: DataFrame, tagger: ChainTagger) -> DataFrame:
    """doc_id and ``secrets``: an array of (kind, start, end) in code points, by start, then kind.

    ``docs`` needs doc_id and text; other columns are ignored. Every row gives a row; null and empty texts
    hold no secret.
    """

    def scan(batches):
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in secret_spans(text or "", tagger)]
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], names=["doc_id", "secrets"])

    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of each fixed kind, a digest of those spans, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_secrets(docs, fit_tagger(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def times(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != KINDS[3])
    return found.select("doc_id", *map(times, KINDS[:3]), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
