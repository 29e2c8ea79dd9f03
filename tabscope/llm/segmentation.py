"""Subword segmentation of one text in independent chunks, as a max-plus scan.

A segmentation is a path over pieces, and its weight the sum over neighbouring
pieces. For a unigram model that is the piece's score; for byte-pair encoding a pair
weighs 0 if merging the two pieces' characters gives back exactly these pieces, and
minus infinity if not: a sequence is the encoding if and only if all its pairs are valid.

The state at a chunk boundary is the piece that covers the character before it. Each
chunk yields the best weight from every entry state to every exit state. These
matrices multiply in the max-plus sense; the product fixes the states at all
boundaries, and each chunk then finds its own pieces.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

State = tuple[int, int]  # characters before and from the boundary on
START: State = (0, 0)


class PieceModel:
    """The pieces of a SentencePiece model, with byte fallback for other characters."""

    def __init__(self, proto: bytes):
        self.proto = proto

    def __reduce__(self):
        return PieceModel, (self.proto,)

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.proto)

    @cached_property
    def is_unigram(self) -> bool:
        spec = sentencepiece_model_pb2.ModelProto.FromString(self.proto).trainer_spec
        if spec.model_type not in (spec.UNIGRAM, spec.BPE):
            raise ValueError("only unigram and byte-pair models have a segmentation path")
        return spec.model_type == spec.UNIGRAM

    @cached_property
    def pieces(self) -> dict[str, tuple[int, float]]:
        """Id and score of every piece of text."""
        p = self.processor
        return {p.id_to_piece(i): (i, p.get_score(i)) for i in range(p.get_piece_size())
                if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))}

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces))

    @cached_property
    def _weights(self) -> dict[tuple[str, str], float]:
        return {}

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text: the best-scored, then leftmost pair merges first."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.pieces[x + y][1], k) for k, (x, y) in enumerate(zip(parts, parts[1:])) if x + y in self.pieces]
            if not found:
                break
            k = min(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def weight(self, left: str, right: str) -> float:
        """Weight of the pair; ``left`` is empty at the start of the text."""
        known = self._weights.get((left, right))
        if known is None:
            if self.is_unigram:
                lowest = min(score for _, score in self.pieces.values()) - 10
                known = self.pieces.get(right, (0, lowest))[1]
            else:
                known = 0.0 if self.merged(left + right) == ([left, right] if left else [right]) else -np.inf
            self._weights[left, right] = known
        return known

    def ids(self, piece: str) -> list[int]:
        if piece in self.pieces:
            return [self.pieces[piece][0]]
        found = [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()]
        return found if self.processor.is_byte(found[0]) else [self.processor.unk_id()]


class Chunk:
    """Characters ``begin`` to ``end`` of ``text``, which holds the longest piece's length more on both sides."""

    def __init__(self, model: PieceModel, text: str, begin: int, end: int):
        self.model, self.text, self.begin, self.end = model, text, begin, end

    def _from(self, at: int) -> list[int]:
        """Ends of the pieces that start here; a character alone always is one."""
        limit = min(self.model.longest, len(self.text) - at)
        return [at + n for n in range(1, limit + 1) if n == 1 or self.text[at:at + n] in self.model.pieces]

    def entries(self) -> list[State]:
        if self.begin == 0:
            return [START]
        return [(self.begin - at, end - self.begin) for at in range(max(0, self.begin - self.model.longest), self.begin)
                for end in self._from(at) if end >= self.begin]

    def _sweep(self, entries: list[State]):
        """Per position, the pieces that end there: start to (weights by entry, start of the piece before)."""
        ending: dict[int, dict[int, tuple]] = {}
        for k, (back, ahead) in enumerate(entries):
            first = np.full(len(entries), -np.inf)
            first[k] = 0.0
            ending.setdefault(self.begin + ahead, {})[self.begin - back] = first, None
        for at in range(self.begin, self.end):
            before = ending.get(at)
            for end in self._from(at) if before else ():
                piece, best, origin = self.text[at:end], None, None
                for start, (weights, _) in before.items():
                    step = self.model.weight(self.text[start:at], piece)
                    if step == -np.inf:
                        continue
                    if best is None:
                        best, origin = weights + step, start
                    else:
                        if len(entries) == 1 and weights[0] + step > best[0]:
                            origin = start
                        best = np.maximum(best, weights + step)
                if best is not None:
                    ending.setdefault(end, {})[at] = best, origin
        return ending

    def transfer(self) -> tuple[list[State], list[State], np.ndarray]:
        """Entry states, exit states, and the best weight between them."""
        entries, exits, columns = self.entries(), [], []
        for end, pieces in self._sweep(entries).items():
            if end >= self.end:
                for start, (weights, _) in pieces.items():
                    if start < self.end:
                        exits.append((self.end - start, end - self.end))
                        columns.append(weights)
        return entries, exits, np.array(columns).T.reshape(len(entries), len(exits))

    def pieces_between(self, entry: State, leave: State) -> list[str]:
        """The pieces that start in the chunk, on the best path between the two states."""
        ending = self._sweep([entry])
        start, end, out = self.end - leave[0], self.end + leave[1], []
        while start >= self.begin and end > start:
            out.append(self.text[start:end])
            start, end = ending[end][start][1], start
        return out[::-1]


def boundary_states(transfers: list[tuple[list[State], list[State], np.ndarray]]) -> list[tuple[State, State]]:
    """The entry and exit state of each chunk on the best path through all of them."""
    weights, steps = {START: 0.0}, []
    for entries, exits, matrix in transfers:
        arrive = np.array([weights.get(e, -np.inf) for e in entries])[:, None] + matrix
        best = arrive.argmax(axis=0)
        steps.append({x: entries[best[k]] for k, x in enumerate(exits)})
        weights = {x: arrive[best[k], k] for k, x in enumerate(exits)}
    leave, path = max(weights, key=weights.get), []
    for step in reversed(steps):
        path.append((step[leave], leave))
        leave = step[leave]
    return path[::-1]
