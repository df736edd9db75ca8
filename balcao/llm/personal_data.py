"""Personal data in texts: fixed patterns, and a conditional random field.

E-mail addresses, IP addresses, payment cards and international phone numbers
have patterns of their own. National phone numbers, dates of birth and identity
numbers look like other numbers; there the words around them decide. A
linear-chain conditional random field learns this from a small table of
annotated lines and labels whole word sequences by Viterbi's method, for many
sequences at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.llm.text import SPACE, Slice, map_batches, slices

PATTERN_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("phone", "birth", "identity")
KINDS = ("email", "ip", "card", "phone", "birth", "identity")

#: Made-up lines; a bracket names what it holds.
ANNOTATED = """
call [phone (555) 014-2231] after six
please call me at [phone 555-014-7788] today
phone: [phone 555 014 9921]
Tel. [phone (030) 5550142] in the office
mobile [phone 07700 900123] or leave a note
our fax is [phone 555.014.6620]
my number is [phone 555-0143]
Telefon [phone 089/5550177] abends
ring [phone 020 7946 0011] for details
born on [birth 12/03/1984] in the north
date of birth: [birth 1984-03-12]
DOB [birth 03/12/1991] and older
she was born [birth 12 March 1984] at home
birthday [birth 1.2.1975]
geboren am [birth 12.03.1984] als zweites Kind
SSN [identity 078-05-1120] on file
social security number [identity 219-09-9999]
passport no. [identity X1234567] expires soon
passport [identity 533380006] was lost
identity card [identity L01X00T47]
CPF [identity 123.456.789-00] of the buyer
id number: [identity 078-05-1125]
the meeting is on 12/03/2024 at noon
version 1.2.19 was released on 2024-03-12
order 555014 has 3 items for 20 dollars
in 1984 there were 120 000 people
pages 120-134 and 200-210 of volume 12
the score was 3-2 after 90 minutes
room 204 on floor 2
on 12 March 2024 the price fell by 4.5 percent
section 3.1.4 describes 16 cases
the train at 12:45 takes 3 hours
part number 555-01 costs 12.99
see table 14 and figure 2.3
a total of 1,250,000 rows in 24 files
ISO 8601 and RFC 2822 are standards
from 1990 to 2010 it grew by 300
model 5550 with 128 units
token = 29c829d525dd88ffd49f258c74e0
key AKIA2JKJZAN4 and value 77
"""

_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
_EDGES = np.isin(np.arange(256), list(b".,;:!?\"'"))

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _EMAIL_DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        else:
            end = at + 1
        at = text.find("@", end)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end (in code points) of what the fixed patterns find, kind by kind."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


# The random field. Tags: 0 for other words, then a first-word and a further-word tag for each kind.
TAGS = 1 + 2 * len(LEARNED_KINDS)


@cache
def word_features(word: str) -> tuple[str, ...]:
    """The shape of a word with a digit; any other word as it is, in lower case."""
    word = word.strip(".,;:!?\"'")
    if not re.search("[0-9]", word):
        return (f"word {word.lower()}",)
    shape = re.sub("[A-Za-z]", "a", re.sub("[0-9]", "0", word))
    return f"shape {shape}", f"runs {re.sub(r'(.)\1+', r'\1', shape)}", f"length {min(len(word), 12)}", f"starts {shape[0]}"


def sequence_features(words: list[str]) -> list[list[str]]:
    """Features of each word of a sequence: its own, and those of two words on either side."""
    own = [word_features(w) for w in words]
    return [
        [f"{d} {f}" for d in (-2, -1, 0, 1, 2) if 0 <= i + d < len(words) for f in own[i + d]] + ["any"] for i in range(len(words))
    ]


def annotated_lines(table: str = ANNOTATED) -> list[tuple[list[str], list[int]]]:
    """Words and tags of each line of the training table."""
    out = []
    for line in table.strip().split("\n"):
        words, tags = [], []
        for kind, inside, outside in re.findall(r"\[(\w+) ([^\]]+)\]|([^\[\]]+)", line):
            for i, word in enumerate((inside or outside).split()):
                words.append(word)
                tags.append(1 + 2 * LEARNED_KINDS.index(kind) + (i > 0) if kind else 0)
        out.append((words, tags))
    return out


def _allowed() -> np.ndarray:
    """0 where a tag may follow another, else a large penalty: a further word needs a word of its kind before it."""
    out = np.zeros((TAGS, TAGS))
    for inner in range(2, TAGS, 2):
        out[:, inner] = -1e4
        out[[inner - 1, inner], inner] = 0
    return out


@dataclass(frozen=True)
class Field:
    """Weights of a linear-chain random field."""

    weights: dict[str, np.ndarray]
    follows: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), TAGS))
        for i, features in enumerate(sequence_features(words)):
            for feature in features:
                if feature in self.weights:
                    out[i] += self.weights[feature]
        out[0, 2::2] = -1e4
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@cache
def train(table: str = ANNOTATED, steps: int = 300, decay: float = 0.01) -> Field:
    """Fit the field by gradient ascent on the likelihood of the annotated lines."""
    lines = annotated_lines(table)
    longest = max(len(w) for w, _ in lines)
    names = {f: i for i, f in enumerate(dict.fromkeys(f for w, _ in lines for fs in sequence_features(w) for f in fs))}
    seen = np.zeros((len(lines), longest, len(names)))
    true = np.zeros((len(lines), longest, TAGS))
    real = np.zeros((len(lines), longest), dtype=bool)
    for n, (words, tags) in enumerate(lines):
        for i, features in enumerate(sequence_features(words)):
            seen[n, i, [names[f] for f in features]] = 1
            true[n, i, tags[i]] = 1
            real[n, i] = True
    weights, follows, allowed = np.zeros((len(names), TAGS)), np.zeros((TAGS, TAGS)), _allowed()
    moments = [np.zeros_like(weights), np.zeros_like(follows)]
    pairs = np.einsum("nia,nib->ab", true[:, :-1], true[:, 1:])
    for _ in range(steps):
        score, step = seen @ weights, follows + allowed
        score[:, 0, 2::2] = -1e4
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for i in range(1, longest):
            moved = _log_sum(ahead[:, i - 1, :, None] + step, 1) + score[:, i]
            ahead[:, i] = np.where(real[:, i, None], moved, ahead[:, i - 1])
        for i in range(longest - 2, -1, -1):
            moved = _log_sum(step + (score[:, i + 1] + behind[:, i + 1])[:, None, :], 2)
            behind[:, i] = np.where(real[:, i + 1, None], moved, 0)
        total = _log_sum(ahead[:, -1], 1)
        expected = np.exp(ahead + behind - total[:, None, None]) * real[:, :, None]
        both = ahead[:, :-1, :, None] + step + (score[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
        expected_pairs = (np.exp(np.minimum(both, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))
        slopes = (np.einsum("nif,nit->ft", seen, true - expected) - decay * weights, pairs - expected_pairs - decay * follows)
        for value, moment, slope in zip((weights, follows), moments, slopes, strict=True):
            moment += slope**2
            value += 0.5 * slope / np.sqrt(moment + 1e-8)
    return Field({f: weights[i] for f, i in names.items()}, follows + allowed)


def viterbi(scores: list[np.ndarray], follows: np.ndarray) -> list[np.ndarray]:
    """Best tag sequence for each table of scores; sequences of like length are decoded together."""
    out: list[np.ndarray] = [np.empty(0, np.int64)] * len(scores)
    order = sorted(range(len(scores)), key=lambda i: len(scores[i]))
    for a in range(0, len(order), 512):
        some = order[a : a + 512]
        longest = len(scores[some[-1]])
        best = np.stack([scores[i][0] for i in some])
        back = np.zeros((longest, len(some), TAGS), dtype=np.int8)
        back[:] = np.arange(TAGS)
        lengths = np.array([len(scores[i]) for i in some])
        for t in range(1, longest):
            live = np.flatnonzero(lengths > t)
            paths = best[live][:, :, None] + follows
            back[t, live] = paths.argmax(axis=1)
            best[live] = paths.max(axis=1) + np.stack([scores[some[i]][t] for i in live])
        tags = np.zeros((longest, len(some)), dtype=np.int64)
        tags[-1] = best.argmax(axis=1)
        for t in range(longest - 1, 0, -1):
            tags[t - 1] = back[t, np.arange(len(some)), tags[t]]
        for k, i in enumerate(some):
            out[i] = tags[: lengths[k], k]
    return out


def learned_spans(part: Slice, field: Field) -> list[list[Span]]:
    """What the random field finds in each text of a slice.

    Only words with a digit, and words next to one, can belong to a number, so
    the sequences between such places need no decoding.
    """
    found: list[list[Span]] = [[] for _ in range(part.size)]
    starts, ends = part.runs(~SPACE[part.data])
    digits = np.concatenate(([0], np.cumsum(_DIGIT[part.data])))
    numeric = digits[ends] > digits[starts]
    if not numeric.any():
        return found
    owner = part.owner(starts)
    near = numeric.copy()
    for d in (1, 2):
        near[d:] |= numeric[:-d] & (owner[d:] == owner[:-d])
        near[:-d] |= numeric[d:] & (owner[d:] == owner[:-d])
    edges = np.flatnonzero(np.diff(np.concatenate(([False], near, [False])).astype(np.int8)))
    first, last = edges[::2], edges[1::2]
    cuts = [(a, b) for x, y in zip(first, last, strict=True) for a, b in _within(owner, x, y)]
    words = [[part.data[s:e].tobytes().decode() for s, e in zip(starts[a:b], ends[a:b], strict=True)] for a, b in cuts]
    points = np.concatenate(([0], np.cumsum((part.data & 0xC0) != 0x80)))
    for (a, _), tags in zip(cuts, viterbi([field.scores(w) for w in words], field.follows), strict=True):
        i = 0
        while i < len(tags):
            tag, j = tags[i], i + 1
            while tag and j < len(tags) and tags[j] == tag + 1:
                j += 1
            if tag and numeric[a + i : a + j].any():
                s, e = starts[a + i], ends[a + j - 1]
                while s < e and _EDGES[part.data[s]]:
                    s += 1
                while s < e and _EDGES[part.data[e - 1]]:
                    e -= 1
                base = points[part.offsets[owner[a]]]
                found[owner[a]].append((LEARNED_KINDS[(tag - 1) // 2], int(points[s] - base), int(points[e] - base)))
            i = j
    return found


def _within(owner: np.ndarray, first: int, last: int) -> Iterator[tuple[int, int]]:
    """Cut a run of words where one text ends and the next begins."""
    inner = first + 1 + np.flatnonzero(owner[first + 1 : last] != owner[first : last - 1])
    edges = [first, *inner, last]
    return zip(edges[:-1], edges[1:], strict=True)


def find_personal_data(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """Personal data in every whole text.

    Returns doc_id, `base` (spans of the fixed patterns) and `added` (spans of
    the random field that touch none of those), each span with kind, start and
    end in code points, ordered by kind and start. Null and empty texts have none.
    """
    held = docs.sparkSession.sparkContext.broadcast(field or train())
    marks = _DIGIT.copy()
    marks[ord("@")] = True

    def make(batch: pa.RecordBatch):
        for part in slices(batch.column(1)):
            marked = part.count(marks[part.data]) > 0
            base = [pattern_spans(t.tobytes().decode()) if m else [] for t, m in zip(part, marked, strict=True)]
            added = learned_spans(part, held.value)
            added = [[x for x in new if not any(x[1] < b[2] and b[1] < x[2] for b in old)] for new, old in zip(added, base, strict=True)]
            yield {
                "doc_id": batch.column(0).slice(part.first, part.size),
                "base": pa.array([_rows(x) for x in base], kind),
                "added": pa.array([_rows(x) for x in added], kind),
            }

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    span = "array<struct<kind:string,start:bigint,end:bigint>>"
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), f"doc_id bigint, base {span}, added {span}", make)


def _rows(spans: list[Span]) -> list[dict]:
    return [{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1]))]


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count, digest and list of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind))

    order = F.array(*map(F.lit, KINDS))
    every = F.array_sort(
        F.transform(F.concat("base", "added"), lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))
    )
    return found.select(
        "doc_id",
        *(counted(k).cast("bigint").alias(f"n_{k}") for k in PATTERN_KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(every).alias("spans"),
    )
