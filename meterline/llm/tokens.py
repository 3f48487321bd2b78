"""Token ids of whole texts with a byte-level BPE vocabulary, at the speed of dictionary lookups.

Byte-level BPE vocabularies first split a text into words and runs of other
signs and then encode each by itself. Texts repeat most of their words, so
each distinct piece is encoded once and remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    import numpy as np

# Latin letters in UTF-8, after a space or not. The vocabulary's split leaves such pieces whole, so it can be
# skipped, which is most of the work for new words.
WHOLE_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc8][\x80-\xbf])+")
REMEMBERED_PIECES = 500_000
BYTES_AT_ONCE = 1 << 22
WORDS_A_LINE = 200
ID_BYTES = 4

# What a byte of UTF-8 text says about its character, as far as one byte can tell.
SPACE, LETTER_OR_DIGIT, SIGN, OTHER = 1, 2, 4, 8  # OTHER: no white space starts with this byte
KINDS = bytes(
    SPACE if byte in b"\t\n\v\f\r " else LETTER_OR_DIGIT if byte < 128 and chr(byte).isalnum() else SIGN if byte < 128 else
    OTHER if byte >= 0xc3 and byte not in b"\xe1\xe2\xe3" else 0
    for byte in range(256))

# Byte-level vocabularies write bytes that have no visible sign of their own as characters from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in VISIBLE)}
LINE_BREAK_SIGN = chr(BYTE_SIGNS[ord("\n")])


class TextEncoder:
    """Encodes texts as little-endian 32-bit ids.

    ``path`` is a ``tokenizers`` JSON file with a byte-level split. Ids are those that the
    library itself gives, also for added tokens such as an end-of-text sign that occur in a
    text. Up to twice ``remembered`` pieces are kept, those used lately before others.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # The vocabulary cuts added tokens out of a text before it splits the rest.
        self._added = sorted((t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()),
                             key=len, reverse=True)
        self._any_added = re.compile(b"|".join(map(re.escape, self._added)))
        by_line = {"type": "Split", "pattern": {"String": LINE_BREAK_SIGN}, "behavior": "Isolated", "invert": False}
        simple = json.loads(self._tokenizer.to_str()) | {"pre_tokenizer": by_line, "post_processor": None}
        self._word_tokenizer = Tokenizer.from_str(json.dumps(simple))
        self._line_break = self._tokenizer.token_to_id(LINE_BREAK_SIGN)
        self._limit = remembered
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as bytes, four for each id; none for a null or empty text."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn; some megabytes of texts are encoded at a time."""
        some, size = [], 0
        for text in texts:
            some.append((text or "").encode())
            size += len(some[-1])
            if size >= BYTES_AT_ONCE:
                yield from self._encode_some(some)
                some, size = [], 0
        yield from self._encode_some(some)

    def _encode_some(self, texts: list[bytes]) -> Iterator[bytes]:
        """Look up each distinct piece once and put the ids together in the order of the pieces."""
        import numpy as np
        import pyarrow as pa

        ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        data = b"".join(texts)
        if not data:
            yield from texts
            return
        cuts = np.append(piece_starts(data, ends, self._added_places(texts)), len(data))
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        found = self._ids_of(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // ID_BYTES
        order = pieces.indices.to_numpy()
        counts = sizes[order]
        token_ends = np.cumsum(counts)
        # Where each piece's ids are among those found, less where they go.
        shift = (np.cumsum(sizes) - sizes)[order] - (token_ends - counts)
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(shift, counts) + np.arange(token_ends[-1])].tobytes()
        start = 0
        for end in (np.append(0, token_ends)[np.searchsorted(cuts, ends)] * ID_BYTES).tolist():
            yield ids[start:end]
            start = end

    def _added_places(self, texts: list[bytes]) -> list[tuple[int, int]]:
        """Where added tokens stand in the joined texts."""
        places, before = [], 0
        for text in texts:
            if any(token in text for token in self._added):
                places += [(before + m.start(), before + m.end()) for m in self._any_added.finditer(text)]
            before += len(text)
        return places

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of distinct pieces; when too many are known, those known so far become the older ones."""
        found = list(map(self._known.get, pieces))
        missing = [k for k, ids in enumerate(found) if ids is None]
        words, others = [], []
        for k in missing:
            found[k] = self._older.get(pieces[k])
            if found[k] is None:
                (words if WHOLE_WORD.fullmatch(pieces[k]) else others).append(k)
        for k, ids in zip(words, self._ids_of_words([pieces[k] for k in words]), strict=True):
            found[k] = ids
        texts = [pieces[k].decode() for k in others]
        for k, encoding in zip(others, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            found[k] = pack(f"<{len(encoding.ids)}I", *encoding.ids)
        if len(self._known) + len(missing) > self._limit:
            self._older, self._known = self._known, dict(zip(pieces, found))
        else:
            self._known.update((pieces[k], found[k]) for k in missing)
        return found

    def _ids_of_words(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of whole words, which the tokenizer gets many at a time, each ended by a line break."""
        import numpy as np

        lines = [b"\n".join([*words[k:k + WORDS_A_LINE], b""]).decode("latin-1").translate(BYTE_SIGNS)
                 for k in range(0, len(words), WORDS_A_LINE)]
        for encoding in self._word_tokenizer.encode_batch_fast(lines, add_special_tokens=False):
            ids = np.array(encoding.ids, "<u4")
            data, start = ids.tobytes(), 0
            for end in (np.flatnonzero(ids == self._line_break) * ID_BYTES).tolist():
                yield data[start:end]
                start = end + ID_BYTES


def piece_starts(data: bytes, ends: np.ndarray, whole: list[tuple[int, int]]) -> np.ndarray:
    """Where to cut joined UTF-8 texts that end at ``ends``, without cutting the places in ``whole``.

    Cuts only where the vocabulary's own split always has a boundary: around white space, where a single
    space stays with what follows it, and between letters or digits and other signs. An apostrophe stays
    with the letters after it, as the split knows some endings such as 's.
    """
    import numpy as np

    signs = np.frombuffer(data, np.uint8)
    kinds = np.frombuffer(data.translate(KINDS), np.uint8)
    borders = np.unique(np.concatenate([[0], ends, np.array(whole, np.int64).ravel()])).astype(np.int64)
    borders = borders[borders < len(data)]
    space, sign, plain = kinds == SPACE, kinds == SIGN, kinds == LETTER_OR_DIGIT
    solid = kinds > SPACE
    # Letters of two bytes: C3 to C8 and one more, but for the signs of multiplication and division.
    first, second = signs[:-1], signs[1:]
    word_end = plain.copy()
    word_end[1:] |= (first >= 0xc3) & (first <= 0xc8) & ((first != 0xc3) | ((second & 0xdf) != 0x97))
    before_solid = np.append(solid[1:], False)
    before_solid[borders[1:] - 1] = False  # what follows a text or an added token does not count
    cut = space & before_solid
    cut[1:] |= space[1:] & (word_end | sign)[:-1]
    cut[1:] |= space[:-1] & (first != ord(" ")) & solid[1:]
    cut[1:] |= sign[1:] & word_end[:-1]
    cut[1:] |= plain[1:] & sign[:-1] & (first != ord("'"))
    for start, end in whole:
        cut[start:end] = False
    cut[borders] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker, which keeps what it has learned from one task to the next."""
    return TextEncoder(path)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file ``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
