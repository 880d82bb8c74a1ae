"""A byte-level BPE tokenizer (A) and a SentencePiece model (B), applied to the same bytes.

Neither lets a token run from a word into the space after it. So a text can be cut into *words*,
each with the white space before it, and every different word needs to be encoded only once.
"""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plaudit.llm.words import utf8_bytes

_SENTENCEPIECE_SPACE = "▁"

# A call to a tokenizer costs as much as a word, so each takes several.
_WORDS_PER_CALL = 64

# What either tokenizer may join to a space that follows it.
_WHITESPACE_CHARS = (
    *filter(str.isspace, map(chr, range(0x3001))),
    "\u180e",
    _SENTENCEPIECE_SPACE,
)


class TokenizerPair:
    """The tokenizers in a ``tokenizers`` JSON file and a SentencePiece model file.

    The files are read here and travel with the object. ``a_bytes`` and ``b_bytes`` spell each id.
    ``same`` is the identity map: for each A id the B id with the same bytes, or -1.
    """

    def __init__(self, byte_bpe_path: str | Path, piece_model_path: str | Path):
        self._definitions = (
            Path(byte_bpe_path).read_bytes(),
            Path(piece_model_path).read_bytes(),
        )
        self.a_bytes = _byte_level_vocab(json.loads(self._definitions[0]))
        self.b_bytes = _sentencepiece_vocab(
            SentencePieceProcessor(model_proto=self._definitions[1])
        )
        # Byte pieces come first, so a character that has a piece of its own maps to that.
        b_ids = {spelling: b_id for b_id, spelling in enumerate(self.b_bytes)}
        self.same = np.array([b_ids.get(spelling, -1) for spelling in self.a_bytes])
        self.a_lengths = np.array([len(spelling) for spelling in self.a_bytes])
        self.b_lengths = np.array([len(spelling) for spelling in self.b_bytes])

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizers"
        }

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The A ids and B ids of all words in a row, and which words both spell exactly.

        The other words get no ids.
        """
        a, b = self._tokenizers
        a_ids, b_ids, is_exact = [], [], []

        def add(run: list[str]) -> None:
            text = "".join(run)
            own_a = a.encode_batch_fast([text], add_special_tokens=False)[0].ids
            own_b = b.encode(text[1:])
            fits = (
                _decode_to_bytes(own_a, self.a_bytes)
                == text.encode()
                == _decode_to_bytes(own_b, self.b_bytes)
            )
            if fits:
                a_ids.extend(own_a)
                b_ids.extend(own_b)
            if fits or len(run) == 1:
                is_exact.extend([fits] * len(run))
            else:
                for word in run:
                    add([word])

        for run in _batch_words(words):
            add(run)
        return (
            np.array(a_ids, np.int32),
            np.array(b_ids, np.int32),
            np.array(is_exact, bool),
        )

    @cached_property
    def _tokenizers(self) -> tuple[Tokenizer, SentencePieceProcessor]:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        a = Tokenizer.from_buffer(self._definitions[0])
        a.encode_special_tokens = True
        a.no_truncation()
        a.no_padding()
        return a, SentencePieceProcessor(model_proto=self._definitions[1])


def split_words(texts: pa.Array) -> pa.LargeListArray:
    """The words of each text, after a space is put before it. An empty text has none."""
    spaced = pc.if_else(
        pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
    )
    data, bounds = utf8_bytes(spaced)
    spaces = np.flatnonzero(data == ord(" "))
    endings = data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1]
    is_start = np.zeros(len(data) + 1, dtype=bool)
    is_start[spaces[~_WHITESPACE_SUFFIX_TABLE[endings]]] = True
    # B gives nothing for a space alone, so a last one stays with its word.
    is_start[bounds[bounds > 0] - 1] = False
    is_start[bounds] = True
    starts = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, *map(pa.py_buffer, (starts, data))
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, bounds), words)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Marks the pairs of bytes in which one of ``_SPACES`` may end."""
    marked = np.zeros((256, 256), dtype=bool)
    for *leading, last in map(str.encode, _WHITESPACE_CHARS):
        marked[leading[-1] if leading else slice(None), last] = True
    return marked.ravel()


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


def _batch_words(words: list[str]) -> Iterator[list[str]]:
    """Words that keep their tokens when they are encoded as one text."""
    start = 0
    for end, word in enumerate(words, 1):
        if (
            end - start == _WORDS_PER_CALL
            or end == len(words)
            or word.endswith(_WHITESPACE_CHARS)
        ):
            yield words[start:end]
            start = end


def _decode_to_bytes(ids: list[int], entries: list[bytes]) -> bytes:
    return b"".join(map(entries.__getitem__, ids))


def _byte_level_vocab(definition: dict) -> list[bytes]:
    splitter = definition["pre_tokenizer"] or {}
    if splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True):
        raise ValueError(
            "tokenizer A must be a byte-level BPE with the usual split into words"
        )
    # A visible Latin-1 character stands for its own byte. The other bytes follow from U+0100 on.
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    hidden = sorted(set(range(256)).difference(visible))
    as_bytes = {256 + at: byte for at, byte in enumerate(hidden)}
    vocabulary = definition["model"]["vocab"].items()
    entries = {
        at: entry.translate(as_bytes).encode("latin-1") for entry, at in vocabulary
    }
    entries |= {
        added["id"]: added["content"].encode() for added in definition["added_tokens"]
    }
    return [entries.get(at, b"") for at in range(max(entries) + 1)]


def _sentencepiece_vocab(model: SentencePieceProcessor) -> list[bytes]:
    def spelling(at: int, piece: str) -> bytes:
        if model.is_byte(at):
            return bytes.fromhex(piece[3:-1])
        return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()

    entries = [spelling(at, model.id_to_piece(at)) for at in range(len(model))]
    if any(b" " in entry.lstrip(b" ") for entry in entries):
        raise ValueError(
            "tokenizer B must have no piece that runs from one word into the next"
        )
    return entries
