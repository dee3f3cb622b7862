"""Secrets in texts: fixed patterns, and a linear-chain conditional random field that adds to them.

The field tags every token as the begin of a secret, its inside, or outside. It learns from the
patterns' own finds in a bounded sample of windows. As the neighbouring words are hidden in some of
them, it also finds secrets without a telling word in front, and ones whose shape no pattern names.

Tags are decoded by Viterbi's algorithm. Most tokens score so far outside that no neighbour can
change their tag. They cut the chain into short stretches, which are decoded side by side; the
result is that of the whole chain.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.llm.texts import Texts, map_texts, text_parts
from vigie.session import fresh_work_path

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED_WORDS = ("passw", "secret", "token", "api_key", "apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")

#: The field learns from at most so many windows with secrets, and as many without.
WINDOWS = 4000
WINDOW = 24
WINDOWS_PER_TEXT = 8
OUTSIDE, BEGIN, INSIDE = 0, 1, 2

_OTHER, _LOWER, _UPPER, _DIGIT, _SYMBOL, _WIDE = range(6)
_KIND = np.zeros(256, np.uint8)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = _LOWER, _UPPER, _DIGIT, _WIDE
_KIND[list(b"+/_-")] = _SYMBOL
#: Values of each feature: shape, own class with the gap before it, the neighbours' words and classes, the text's make-up.
SIZES = (2048, 512, 4096, 4096, 512, 512, 512)
NEIGHBOURS = (2, 3)
_OFFSETS = np.concatenate([[0], np.cumsum(SIZES)[:-1]])


def pattern_secrets(text: str) -> list[tuple[int, int, int, int]]:
    """The patterns' finds as (kind, start, end, start of the secret value), by start and kind."""
    found = []
    low = text.lower()
    if any(word in low for word in ASSIGNED_WORDS):
        found += [(0, m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        found += [(kind, m.start(), m.end(), m.start()) for m in pattern.finditer(text)]
    return sorted(found)


class Tokens(NamedTuple):
    """The tokens of some texts: runs of letters, digits and ``+/_-``."""

    starts: np.ndarray    #: first byte of each token
    ends: np.ndarray      #: byte after it
    bounds: np.ndarray    #: tokens of text i are bounds[i] to bounds[i + 1]
    first: np.ndarray     #: first byte of each text
    features: np.ndarray  #: a row for each token: places in the field's weights
    data: np.ndarray      #: the texts in UTF-8, a line break after each


def tokenise(texts: Texts) -> Tokens:
    """Cut texts into tokens and describe each."""
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    first = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])]).astype(np.int64)
    kind = _KIND[data]
    edges = np.flatnonzero(np.diff(kind > 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.searchsorted(starts, first)
    if not len(starts):
        return Tokens(starts, ends, bounds, first, np.zeros((0, len(SIZES)), np.int32), data)

    def amount(mask: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(mask, dtype=np.int32)])

    length = ends - starts
    digits, signs = amount(kind == _DIGIT), amount((data == ord("=")) | (data == ord(":")))
    holds = np.zeros(len(starts), np.int64)
    for bit, wanted in enumerate((_LOWER, _UPPER, _SYMBOL, _WIDE)):
        total = amount(kind == wanted)
        holds += (total[ends] > total[starts]).astype(np.int64) << bit
    own_digits = digits[ends] - digits[starts]
    holds += (own_digits > 0).astype(np.int64) << 4
    changes = amount(np.diff(kind, prepend=kind[:1]) != 0)
    mixed = np.searchsorted([1, 3, 6], changes[ends] - changes[np.minimum(starts + 1, ends)], side="right")
    sized = np.searchsorted([3, 6, 9, 13, 17, 22, 30, 36, 44, 70, 130], length, side="right")
    coarse = holds * 16 + sized
    quotes = amount((data == ord('"')) | (data == ord("'")))
    since = np.concatenate([[0], ends[:-1]])
    gap = (signs[starts] > signs[since]) * 1 + (quotes[starts] > quotes[since]) * 2
    shape = (coarse * 4 + mixed)

    def letter(place: np.ndarray) -> np.ndarray:
        return data[place].astype(np.int64) | 32

    word = 1 + (length * 7 + letter(starts) * 31 + letter(np.minimum(starts + 1, ends - 1)) * 1009 + letter(ends - 1) * 9176
                + letter(np.maximum(ends - 2, starts)) * 131) % (SIZES[2] - 1)
    opens, closes = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    filled = bounds[1:] > bounds[:-1]
    opens[bounds[:-1][filled]], closes[bounds[1:][filled] - 1] = True, True

    def beside(values: np.ndarray, shift: int) -> np.ndarray:
        return np.where(opens if shift > 0 else closes, 0, np.roll(values, shift))

    size = np.maximum(np.diff(first), 1)
    made_up = (np.searchsorted([0.01, 0.05, 0.2], np.diff(digits[first]) / size, side="right") * 4
               + np.searchsorted([0.002, 0.01, 0.03], np.diff(signs[first]) / size, side="right"))
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    columns = (shape, gap * 128 + holds * 4 + mixed, beside(word, 1), beside(word, -1), beside(coarse, 1), beside(coarse, -1),
               made_up[text] * 32 + holds)
    features = np.stack([offset + column for offset, column in zip(_OFFSETS, columns)], axis=1).astype(np.int32)
    return Tokens(starts, ends, bounds, first, features, data)


def _log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    most = scores.max(axis=axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(scores - most).sum(axis=axis))


class SecretTagger:
    """The conditional random field: a weight for each feature value and tag, and one for each pair of tags.

    Every text starts after an outside tag and ends before one.
    """

    def __init__(self) -> None:
        self.weights = np.zeros((sum(SIZES), 3))
        self.steps = np.zeros((3, 3))

    def fit(self, features: np.ndarray, tags: np.ndarray, passes: int = 6, batch: int = 128, rate: float = 0.3,
            hidden: float = 0.4, decay: float = 1e-4) -> SecretTagger:
        """Raise the likelihood of the tags of equally long windows by adaptive gradient steps.

        In a share ``hidden`` of the windows of each step, the neighbouring words are hidden.
        """
        draw = np.random.default_rng(0)
        seen, seen_steps = np.full(self.weights.shape, 1e-2), np.full((3, 3), 1e-2)
        for _ in range(passes):
            order = draw.permutation(len(tags))
            for at in range(0, len(order), batch):
                x, y = features[order[at:at + batch]].copy(), tags[order[at:at + batch]]
                for column in NEIGHBOURS:
                    x[draw.random(len(x)) < hidden, :, column] = _OFFSETS[column]
                share, pairs = self._expected(x)
                np.put_along_axis(share, y[..., None], np.take_along_axis(share, y[..., None], 2) - 1, 2)
                around = np.pad(y, ((0, 0), (1, 1)))
                pairs -= np.bincount((around[:, :-1] * 3 + around[:, 1:]).ravel(), minlength=9).reshape(3, 3)
                used, place = np.unique(x, return_inverse=True)
                slope = np.stack([np.bincount(place.ravel(), np.repeat(share[..., tag].ravel(), x.shape[2]), len(used)) for tag in range(3)], axis=1)
                slope = slope / len(y) + decay * self.weights[used]
                seen[used] += slope ** 2
                self.weights[used] -= rate * slope / np.sqrt(seen[used])
                seen_steps += (pairs / len(y)) ** 2
                self.steps -= rate * pairs / len(y) / np.sqrt(seen_steps)
        return self

    def _expected(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of every tag, and the expected count of every pair of tags, by forward and backward sums."""
        emitted = self.weights[x].sum(axis=2)
        n, length, _ = emitted.shape
        forward, backward = np.empty_like(emitted), np.empty_like(emitted)
        forward[:, 0] = self.steps[OUTSIDE] + emitted[:, 0]
        backward[:, -1] = self.steps[:, OUTSIDE]
        for at in range(1, length):
            forward[:, at] = _log_sum(forward[:, at - 1, :, None] + self.steps, 1) + emitted[:, at]
            backward[:, -1 - at] = _log_sum(self.steps + (emitted[:, -at] + backward[:, -at])[:, None], 2)
        total = _log_sum(forward[:, -1] + backward[:, -1], 1)[:, None]
        share = np.exp(forward + backward - total[..., None])
        pairs = np.exp(forward[:, :-1, :, None] + self.steps + (emitted + backward)[:, 1:, None] - total[..., None, None]).sum(axis=(0, 1))
        pairs[OUTSIDE] += share[:, 0].sum(axis=0)
        pairs[:, OUTSIDE] += share[:, -1].sum(axis=0)
        return share, pairs

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The best tags of every text's tokens; text i has the tokens bounds[i] to bounds[i + 1]."""
        emitted = np.zeros((len(features), 3))
        for column in features.T:
            emitted += self.weights[column]
        # What a tag can gain over outside from its neighbours, at most.
        gain = (self.steps - self.steps[:, [OUTSIDE]]).max(axis=0) + (self.steps - self.steps[OUTSIDE]).max(axis=1)
        open_tokens = (emitted[:, 1:] + gain[1:] >= emitted[:, [OUTSIDE]]).any(axis=1)
        tags = np.zeros(len(features), np.int8)
        place = np.flatnonzero(open_tokens)
        if not len(place):
            return tags
        starts_text = np.zeros(len(features) + 1, bool)
        starts_text[bounds] = True
        cut = np.flatnonzero(np.concatenate([[True], (np.diff(place) > 1) | starts_text[place[1:]]]))
        length = np.diff(np.append(cut, len(place)))
        order = np.argsort(-length, kind="stable")
        first, length = place[cut[order]], length[order]
        came_from = np.zeros((len(features) if length[0] > 1 else 0, 3), np.int8)
        best = self.steps[OUTSIDE] + emitted[first]
        going = len(length) - np.searchsorted(length[::-1], np.arange(length[0]), side="right")  # stretches longer than each step
        for at in range(1, length[0]):
            now = slice(0, going[at])
            paths = best[now, :, None] + self.steps
            came_from[first[now] + at] = paths.argmax(axis=1)
            best[now] = paths.max(axis=1) + emitted[first[now] + at]
        tag = (best + self.steps[:, OUTSIDE]).argmax(axis=1)
        for at in range(length[0] - 1, -1, -1):
            now = slice(0, going[at])
            tags[first[now] + at] = tag[now]
            if at:
                tag[now] = came_from[first[now] + at, tag[now]]
        return tags


def _characters(tokens: Tokens, text: int) -> np.ndarray:
    """For each byte of a text, the number of characters before it."""
    own = tokens.data[tokens.first[text]:tokens.first[text + 1]]
    return np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])


def _pattern_tags(tokens: Tokens, text: int, found: list[tuple[int, int, int, int]]) -> np.ndarray:
    """The tags of a text's tokens when the patterns' secrets are all there are."""
    own = slice(tokens.bounds[text], tokens.bounds[text + 1])
    before = _characters(tokens, text)
    start, end = before[tokens.starts[own] - tokens.first[text]], before[tokens.ends[own] - tokens.first[text]]
    tags = np.zeros(len(start), np.int8)
    for _, _, stop, value in found:
        a, b = np.searchsorted(end, value, side="right"), np.searchsorted(start, stop)
        if b > a and not tags[a:b].any():
            tags[a:b] = INSIDE
            tags[a] = BEGIN
    return tags


def fit_tagger(documents: DataFrame) -> SecretTagger | None:
    """A tagger that learned from the patterns' finds in ``text``; None if they find nothing.

    It learns from at most WINDOWS windows of WINDOW tokens with secrets (WINDOWS_PER_TEXT of a text)
    and WINDOWS others, picked by a hash of the text.
    """
    folder = fresh_work_path(documents.sparkSession, "secrets")
    share = WINDOWS / max(documents.count(), 1)

    def cut_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            found = [pattern_secrets(text or "") for text in texts]
            mark = part.column("mark").to_numpy()
            # Twice the wanted share, as some of the texts are too short for a window or hold secrets.
            chosen = [k for k, secrets in enumerate(found) if secrets or mark[k] % (1 << 32) < 2 * share * (1 << 32)]
            tokens = tokenise([texts[k] for k in chosen])
            rows = []
            for k, text in enumerate(chosen):
                tags = _pattern_tags(tokens, k, found[text])
                features = tokens.features[tokens.bounds[k]:tokens.bounds[k + 1]]
                if len(tags) < WINDOW:
                    continue
                at = np.flatnonzero(tags == BEGIN)[:WINDOWS_PER_TEXT] if found[text] else np.array([mark[text] % len(tags)])
                for first in np.clip(at - WINDOW // 2, 0, len(tags) - WINDOW).tolist():
                    some = slice(first, first + WINDOW)
                    rows.append((mark[text], bool(tags[some].any()), features[some].tobytes(), tags[some].tobytes()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.bool_(), pa.binary(), pa.binary()))],
                                             names=["mark", "secret", "features", "tags"])

    (documents.select("text", F.xxhash64("text").alias("mark")).mapInArrow(cut_windows, "mark long, secret boolean, features binary, tags binary")
     .write.parquet(folder))
    stored = documents.sparkSession.read.parquet(folder)
    rows = [row for secret in (True, False)
            for row in stored.where(F.col("secret") == secret).orderBy("mark", "features").limit(WINDOWS).collect()]
    if not rows or not rows[0]["secret"]:
        return None
    features = np.frombuffer(b"".join(row["features"] for row in rows), np.int32).reshape(len(rows), WINDOW, -1)
    return SecretTagger().fit(features, np.frombuffer(b"".join(row["tags"] for row in rows), np.int8).reshape(len(rows), -1).astype(np.int64))


def secrets_of(texts: Texts, tagger: SecretTagger | None) -> list[list[tuple[int, int, int]]]:
    """Every text's secrets as (kind, start, end) in characters, by start and kind.

    What the tagger finds is left out where a pattern's find overlaps it.
    """
    found = [[own[:3] for own in pattern_secrets(text or "")] for text in texts]
    if tagger is None:
        return found
    tokens = tokenise(texts)
    tags = tagger.decode(tokens.features, tokens.bounds)
    opens = tags > 0
    opens[1:] &= (tags[1:] == BEGIN) | (tags[:-1] == OUTSIDE)
    text_of = np.searchsorted(tokens.bounds, np.flatnonzero(tags > 0), side="right") - 1
    for text in np.unique(text_of).tolist():
        first, last = tokens.bounds[text], tokens.bounds[text + 1]
        begins = opens[first:last].copy()
        begins[0] |= tags[first] > 0
        start = np.flatnonzero(begins)
        closes = np.flatnonzero((tags[first:last] > 0) & np.append(begins[1:] | (tags[first + 1:last] == OUTSIDE), True))
        before = _characters(tokens, text)
        known = found[text]
        ends = np.maximum.accumulate([0, *(end for _, _, end in known)])
        starts = [a for _, a, _ in known]
        for a, b in zip(before[tokens.starts[first + start] - tokens.first[text]].tolist(), before[tokens.ends[first + closes] - tokens.first[text]].tolist()):
            if ends[np.searchsorted(starts, b)] <= a:  # all earlier finds end before it
                found[text] = [*found[text], (3, a, b)]
        found[text] = sorted(found[text], key=lambda own: (own[1], own[0]))
    return found


def find_secrets(documents: DataFrame) -> DataFrame:
    """doc_id and secrets of every document: an array of (kind, start, end), by start and kind.

    Places count characters, ends are exclusive. Kinds: ``assign`` (a value assigned to a telling
    word), ``access`` (access key ids), ``hex`` (long hexadecimal numbers) and ``tagged`` (found by the tagger).
    Null and empty texts have no secrets; repeated rows get theirs each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit_tagger(documents))
    kind = "array<struct<kind:string,start:int,end:int>>"
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def describe(texts: Texts) -> tuple[None, list[pa.Array]]:
        return None, [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in own] for own in secrets_of(texts, shared.value)], arrow)]

    return map_texts(documents, "doc_id", f"secrets {kind}", describe)
