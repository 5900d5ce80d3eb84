"""State machines used by `bpe` to encode bytes as tokens and decode tokens to valid UTF-8."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Mapping, Sequence

import numpy as np

# Token ids are packed as little-endian unsigned integers of this many bytes.
ID_BYTES = 4
# Each cache is cleared at this size (about 40 MB). Clearing affects speed, not results.
MAX_TABLE_ENTRIES = 340_000
REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

# Well-formed UTF-8 (Unicode, table 3-7): lead bytes and the valid range of each continuation byte.
_TAIL = range(0x80, 0xC0)
_SEQUENCES = (
    (range(0x00, 0x80), ()),
    (range(0xC2, 0xE0), (_TAIL,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _TAIL)),
    (range(0xE1, 0xED), (_TAIL, _TAIL)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _TAIL)),
    (range(0xEE, 0xF0), (_TAIL, _TAIL)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _TAIL, _TAIL)),
    (range(0xF1, 0xF4), (_TAIL, _TAIL, _TAIL)),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _TAIL, _TAIL)),
)
_EXPECTED_AFTER = {
    lead: continuations for leads, continuations in _SEQUENCES for lead in leads
}


class BoundedCache(dict):
    """A size-bounded cache that computes missing entries on first access."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_TABLE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class Transducer:
    """A single-pass, left-to-right BPE encoder that emits the same tokens as merging by rank.

    A token sequence is the encoding of its bytes if and only if no merge crosses a boundary between
    adjacent tokens (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA",
    2024). A nondeterministic transducer therefore only has to track candidate start offsets for the
    current token, and discard a candidate when that token cannot follow the previous one.

    The transducer is determinised lazily. A state is the bytes read but not yet emitted, and
    represents all candidates within them. A transition emits the tokens common to all remaining
    candidates. The output delay depends on the vocabulary, not on the input length.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._ids = {
            token: rank.to_bytes(ID_BYTES, "little") for token, rank in ranks.items()
        }
        self._tokens = {packed: token for token, packed in self._ids.items()} | {
            b"": b""
        }
        self._unfinished = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._may_follow = BoundedCache(self._stay_apart)
        self._final_output = BoundedCache(self._close)
        self.arcs = BoundedCache(self._arc)

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece of text as packed ids. A piece in the vocabulary maps to its own id."""
        if piece in self._ids:
            return self._ids[piece]
        arcs, output, start = self.arcs, [], 0
        for stop in range(1, len(piece) + 1):
            if emission := arcs[piece[start:stop]]:
                output.append(emission[0])
                start += emission[1]
        output.append(self._final_output[piece[start:]])
        return b"".join(output)

    def _arc(self, buffer: bytes) -> tuple[bytes, int] | None:
        """Return the ids to emit for a state plus one byte and the byte count consumed, or None."""
        starts = [i for i in range(len(buffer) + 1) if buffer[i:] in self._unfinished]
        if starts[0] == 0:
            return None
        prefix = os.path.commonprefix([self._final_output[buffer[:i]] for i in starts])
        ids = [
            prefix[i - ID_BYTES : i] for i in range(ID_BYTES, len(prefix) + 1, ID_BYTES)
        ]
        return (
            (b"".join(ids), sum(len(self._tokens[packed]) for packed in ids))
            if ids
            else None
        )

    def _close(self, state: bytes) -> bytes:
        """Return a state's output at end of input: the only candidate ending on a whole token."""
        for start in range(len(state)):
            if last_id := self._ids.get(state[start:]):
                prefix_ids = self._final_output[state[:start]]
                if self._may_follow[prefix_ids[-ID_BYTES:] + last_id]:
                    return prefix_ids + last_id
        return b""

    def _stay_apart(self, pair: bytes) -> bool:
        """Check whether BPE reproduces this token pair (or single first token) from its bytes."""
        left = self._tokens[pair[:-ID_BYTES]]
        right = self._tokens[pair[-ID_BYTES:]]
        combined, get_rank = left + right, self._ranks.get
        offsets = list(range(len(combined) + 1))
        while merge_ranks := [
            get_rank(combined[a:b], math.inf) for a, b in zip(offsets, offsets[2:])
        ]:
            if (min_rank := min(merge_ranks)) == math.inf:
                break
            if offsets.pop(merge_ranks.index(min_rank) + 1) == len(left):
                return False
        return len(offsets) == (3 if left else 2)


class Utf8StateMachine:
    """An incremental UTF-8 validator that emits complete characters and buffers a partial one.

    The state is the valid ranges of the expected continuation bytes. Each maximal ill-formed
    sequence becomes one replacement character, as the Unicode standard recommends.
    """

    def __init__(self) -> None:
        self._held = bytearray()
        self._expected: tuple[range, ...] = ()

    def feed(self, data: bytes) -> bytes:
        """Consume `data` and return the bytes of the characters it completes."""
        output = bytearray()
        for byte in data:
            if self._expected and byte in self._expected[0]:
                self._expected = self._expected[1:]
            else:
                output += self.finish()
                if byte not in _EXPECTED_AFTER:
                    output += REPLACEMENT
                    continue
                self._expected = _EXPECTED_AFTER[byte]
            self._held.append(byte)
            if not self._expected:
                output += self._held
                self._held.clear()
        return bytes(output)

    def finish(self) -> bytes:
        """Reset the state, returning a replacement character if a partial one was buffered."""
        has_partial_char = bool(self._held)
        self._held.clear()
        self._expected = ()
        return REPLACEMENT if has_partial_char else b""


class StreamDecoder:
    """An incremental token id decoder that handles characters spanning several tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        # The extra last element is the fallback for out-of-vocabulary ids.
        self._tokens = np.full(max(ranks.values()) + 2, REPLACEMENT, object)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        well_formed = [
            token.decode(errors="ignore").encode() == token for token in self._tokens
        ]
        self._is_fragment = ~np.array(well_formed)
        self._machine = Utf8StateMachine()

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Return the characters completed by `ids`. Unknown ids become replacement characters."""
        indices = np.clip(np.asarray(ids, np.int64), -1, len(self._tokens) - 1)
        tokens = self._tokens[indices].tolist()
        output = []
        start = 0
        for i in [*np.flatnonzero(self._is_fragment[indices]).tolist(), len(tokens)]:
            if i > start:
                # Well-formed tokens always reset the state machine and pass through unchanged.
                output += [self._machine.finish(), b"".join(tokens[start:i])]
            if i < len(tokens):
                output.append(self._machine.feed(tokens[i]))
            start = i + 1
        return b"".join(output).decode()

    def finish(self) -> str:
        """Flush the decoder and reset it for the next stream."""
        return self._machine.finish().decode()
