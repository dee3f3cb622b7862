"""Unigram encoding into SentencePiece pieces, and exact decoding.

The best segmentation is the path of highest summed log score (Viterbi) over a
double-array trie of pieces. Characters that no piece covers fall back to
their bytes. In the trie a space stands for the white-space marker, so a marker
sign in the text itself is an ordinary unknown character and survives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigie.llm.texts import Texts, map_texts
from vigie.llm.words import text_slices

MARKER = "▁"
#: Distinct runs of characters whose segmentation a task remembers.
REMEMBERED = 200_000
#: Longer runs are segmented on their own, shorter ones side by side.
SIDE_BY_SIDE_BYTES = 48


class DoubleArrayTrie:
    """Byte strings with numbers: node n has child ``base[n] + byte`` if that one's ``check`` is n."""

    def __init__(self, entries: dict[bytes, int]):
        nodes: list[dict[int, int]] = [{}]
        ends = {}
        for key, number in entries.items():
            at = 0
            for byte in key:
                if byte not in nodes[at]:
                    nodes[at][byte] = len(nodes)
                    nodes.append({})
                at = nodes[at][byte]
            ends[at] = number
        size = 4 * len(nodes) + 1024
        base, check, value = [0] * size, [-1] * size, [-1] * size
        taken, free, roomy = bytearray(size), 1, 1
        taken[0] = 1
        places = [(0, 0)]
        for node, slot in places:
            children = sorted(nodes[node].items())
            if not children:
                continue
            free = taken.index(0, free)
            lowest = children[0][0]
            shifts = [byte - lowest for byte, _ in children]
            first = max(free if len(shifts) == 1 else roomy, lowest + 1)
            tries = 0
            while taken[first] or any(taken[first + shift] for shift in shifts):
                first, tries = taken.index(0, first + 1), tries + 1
            if tries > 20:  # crowded: later nodes with several children look further on
                roomy = max(roomy, first - 64)
            base[slot] = first - lowest
            for byte, child in children:
                target = base[slot] + byte
                taken[target], check[target] = 1, slot
                value[target] = ends.get(child, -1)
                places.append((child, target))
        used = max(slot for _, slot in places) + 257
        self.base, self.check, self.value = (np.array(a[:used], np.int32) for a in (base, check, value))


class PieceModel:
    """The pieces of a SentencePiece file with log scores.

    A file of merge ranks (scores 0, -1, -2, ...) has no probabilities; its ranks become
    log scores by Zipf's law, ``-log(rank + 2.7)``.
    """

    def __init__(self, pieces: list[str], scores: np.ndarray, byte_ids: np.ndarray):
        self.scores, self.byte_ids = scores.astype(np.float64), byte_ids
        texts = [piece.replace(MARKER, " ").encode() for piece in pieces]
        entries = {text: number for number, text in enumerate(texts) if text}
        self.trie = DoubleArrayTrie(entries)
        self.longest = max(map(len, entries))
        self.unknown = float(scores.min()) - 10.0
        # Runs can be segmented alone if no piece reaches over their borders.
        apart = not any(re.search(r"[^ ] |\n", key.decode()) for key in entries)
        self.runs = re.compile(r"\n| *[^ \n]+| +" if apart else r"(?s).+")
        spelled = list(texts)
        for byte, number in enumerate(byte_ids):
            spelled[number] = bytes([byte])
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_to = np.cumsum([len(s) for s in spelled])
        self.forget()

    @classmethod
    def load(cls, path: str) -> PieceModel:
        from sentencepiece import SentencePieceProcessor
        file = SentencePieceProcessor(model_file=path)
        ids = range(file.get_piece_size())
        special = [file.is_control(i) or file.is_unknown(i) or file.is_unused(i) or file.is_byte(i) for i in ids]
        pieces = ["" if s else file.id_to_piece(i) for i, s in zip(ids, special)]
        scores = np.array([0.0 if s else file.get_score(i) for i, s in zip(ids, special)])
        ordinary = scores[~np.array(special)]
        if (ordinary == -np.arange(len(ordinary))).all():
            scores = np.where(special, 0.0, -np.log(2.7 - scores))
        byte_ids = np.array([file.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
        if not all(file.is_byte(int(i)) for i in byte_ids):
            raise ValueError("the piece file has no byte pieces to fall back to")
        return cls(pieces, scores, byte_ids)

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.first, self.count = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "ids": self.ids[:0], "first": self.first[:0], "count": self.count[:0]}

    def _best_paths(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each end position: length and number of the best path's last piece (-1: by bytes)."""
        best = np.full(len(data) + 1, -np.inf)
        step, piece = np.zeros(len(data) + 1, np.int64), np.full(len(data) + 1, -1, np.int64)
        best[starts] = 0.0
        base, check, value = self.trie.base, self.trie.check, self.trie.value
        for offset in range(int(lengths.max(initial=0))):
            going = lengths > offset
            starts, lengths = starts[going], lengths[going]
            here = starts + offset
            open_ = best[here] > -np.inf
            at, limit = here[open_], (starts + lengths)[open_]
            lead = data[at]
            width = np.minimum(1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0), limit - at)
            self._improve(best, step, piece, at, at + width, best[at] + self.unknown, -1)
            node, origin = np.zeros(len(at), np.int64), at
            for reach in range(1, self.longest + 1):
                child = base[node] + data[at]
                alive = check[child] == node
                node, origin, limit, at = child[alive], origin[alive], limit[alive], at[alive] + 1
                if not len(node):
                    break
                found = value[node] >= 0
                number = value[node[found]]
                self._improve(best, step, piece, origin[found], at[found], best[origin[found]] + self.scores[number], number)
                more = at < limit
                node, origin, limit, at = node[more], origin[more], limit[more], at[more]
        return step, piece

    @staticmethod
    def _improve(best, step, piece, origin, end, score, number) -> None:
        better = score > best[end]
        end = end[better]
        best[end], step[end] = score[better], end - origin[better]
        piece[end] = number if np.isscalar(number) else number[better]

    def _segment(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece numbers of all runs in a row, and how many each has."""
        encoded = [run.encode("utf-8", "surrogatepass") for run in runs]
        # One spare byte between runs, as ends and starts have scores of their own.
        data = np.frombuffer(b"\0".join([*encoded, b"\0"]), np.uint8)
        lengths = np.array([len(e) for e in encoded])
        starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
        step, piece = self._best_paths(data, starts, lengths)
        at, run, found = starts + lengths, np.arange(len(runs)), []
        while len(run):  # backwards from the ends
            number = piece[at]
            whole = number >= 0
            found.append((run[whole], at[whole], number[whole]))
            for back in range(1, 5):
                part = ~whole & (step[at] >= back)
                found.append((run[part], at[part] - back + 1, self.byte_ids[data[at[part] - back]]))
            at = at - step[at]
            left = at > starts[run]
            at, run = at[left], run[left]
        run, at, number = (np.concatenate(parts) for parts in zip(*found))
        order = np.argsort(at, kind="stable")
        return number[order].astype(np.int32), np.bincount(run, minlength=len(runs))

    def _learn(self, runs: list[str]) -> None:
        short = [run for run in runs if len(run) <= SIDE_BY_SIDE_BYTES]
        together, counts = self._segment(short) if short else (self.ids[:0], self.count[:0])
        long = [run for run in runs if len(run) > SIDE_BY_SIDE_BYTES]
        alone = [self._segment_long(run) for run in long]
        count = np.concatenate([counts, np.array([len(ids) for ids in alone], np.int64)])
        self.known.update(zip(short + long, range(len(self.known), len(self.known) + len(count))))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.ids = np.concatenate([self.ids, together, *alone])

    def _segment_long(self, run: str) -> np.ndarray:
        """One run on its own, position by position."""
        data = run.encode("utf-8", "surrogatepass")
        if not hasattr(self, "_lists"):
            self._lists = tuple(a.tolist() for a in (self.trie.base, self.trie.check, self.trie.value, self.scores))
        base, check, value, scores = self._lists
        best, back = [0.0] + [-np.inf] * len(data), [(0, -1)] * (len(data) + 1)
        for start in range(len(data)):
            score = best[start]
            if score == -np.inf:
                continue
            lead = data[start]
            end = min(start + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0), len(data))
            if score + self.unknown > best[end]:
                best[end], back[end] = score + self.unknown, (start, -1)
            node = 0
            for at in range(start, min(start + self.longest, len(data))):
                child = base[node] + data[at]
                if check[child] != node:
                    break
                node, number = child, value[child]
                if number >= 0 and score + scores[number] > best[at + 1]:
                    best[at + 1], back[at + 1] = score + scores[number], (start, number)
        out, at = [], len(data)
        while at:
            start, number = back[at]
            out.extend([number] if number >= 0 else self.byte_ids[list(data[start:at])][::-1].tolist())
            at = start
        return np.array(out[::-1], np.int32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The piece numbers of all texts in a row, and where each text's begin and end.

        A text is encoded with a space before it, as the pieces of a first word have one. Null and
        empty texts have no pieces.
        """
        runs, sizes = [], []
        for text in texts:
            own = self.runs.findall(" " + text) if text else []
            runs += own
            sizes.append(len(own))
        if len(self.known) > REMEMBERED:
            self.forget()
        fresh = {run for run in runs if run not in self.known}
        if fresh:
            self._learn(sorted(fresh))
        code = np.fromiter(map(self.known.__getitem__, runs), np.int64, len(runs))
        count = self.count[code]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(self.first[code] - before[:-1], count) + np.arange(before[-1])]
        return ids, before[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of piece numbers; special pieces are silent."""
        end = self.spelled_to[ids]
        size = end - np.where(ids > 0, self.spelled_to[ids - 1], 0)
        before = np.concatenate([[0], np.cumsum(size)])
        data = self.spelling[np.repeat(end - size - before[:-1], size) + np.arange(before[-1])].tobytes()
        return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(before[bounds[:-1]], before[bounds[1:]])]


def _encoded(model: PieceModel, texts: Texts) -> Iterator[tuple[Texts, np.ndarray, np.ndarray]]:
    for some in text_slices(texts):
        yield some, *model.encode(some)


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id, pieces (their numbers), n_pieces and restored (decoding gives the text back) of every document.

    Null and empty texts have no pieces. Repeated rows are encoded each; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def encode(texts: Texts) -> tuple[None, list[pa.Array]]:
        lists, counts, restored = [], [], []
        for some, ids, bounds in _encoded(shared.value, texts):
            lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())))
            counts.append(np.diff(bounds))
            restored += [back == (text or "") for back, text in zip(shared.value.decode(ids, bounds), some)]
        return None, [pa.concat_arrays(lists), pa.array(np.concatenate(counts), pa.int64()), pa.array(restored, pa.bool_())]

    return map_texts(documents, "doc_id", "pieces array<int>, n_pieces long, restored boolean", encode)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id and text from doc_id and pieces; null pieces give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    kind = dict(encoded.dtypes)["doc_id"]

    def run(batches):
        for batch in batches:
            lists = batch.column("pieces").to_pylist()
            bounds = np.concatenate([[0], np.cumsum([len(ids or ()) for ids in lists])]).astype(np.int64)
            ids = np.array([i for ids in lists for i in ids or ()], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.decode(ids, bounds), pa.string())],
                                             names=["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, f"doc_id {kind}, text string")
