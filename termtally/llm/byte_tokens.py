"""Tokenizers that map each token to exact bytes, so that two tokenizations can be aligned."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termtally.llm.arrays import sizes_to_offsets, get_lengths
from termtally.llm.tokenizing import (
    PROBE,
    WORDS_PER_TEXT,
    EncodedBatch,
    WordCache,
    encode_uncached,
    find_word_boundaries,
)

BYTE_PIECE_PATTERN = re.compile(r"<0x([0-9A-F]{2})>")
SPACE_PIECE = "\N{LOWER ONE EIGHTH BLOCK}"
# ``normalizer_spec { add_dummy_prefix: false }``. In protobuf, later fields override earlier ones.
NO_DUMMY_PREFIX_PROTO = bytes([0x1A, 0x02, 0x18, 0x00])
# Split points depend on the surrounding bytes, which may be truncated at the end of a window.
WINDOW_MARGIN = 8


class Tokens(NamedTuple):
    """The concatenated tokens of a batch of texts.

    Attributes:
        ids: the id of each token.
        sizes: the byte length of each token.
        counts: the number of tokens in each text.
        exact: for each text, whether its tokens reproduce it byte for byte and are all non-empty.
    """

    ids: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    exact: np.ndarray

    def only(self, text_mask: np.ndarray) -> "Tokens":
        """Keep only the tokens of the selected texts. Other texts remain, with zero tokens."""
        if text_mask.all():
            return self
        token_mask = np.repeat(text_mask, self.counts)
        return Tokens(
            self.ids[token_mask],
            self.sizes[token_mask],
            self.counts * text_mask,
            self.exact,
        )


class ByteTokenizer(ABC):
    """Base tokenizer that stores the bytes of each token and caches encoded words.

    Texts are split into words only between two bytes that are never adjacent within a token, so no
    merge can cross a split. If splitting changes the tokens of a probe text, it is disabled.
    """

    def __init__(self, token_bytes: Sequence[bytes]):
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._sizes = get_lengths(token_bytes)
        self._inside_token = np.zeros((256, 256), bool)
        byte_pairs = {pair for token in token_bytes for pair in zip(token, token[1:])}
        for pair in byte_pairs:
            self._inside_token[pair] = True
        self._id_type = np.min_scalar_type(len(token_bytes) - 1)
        self._cache = WordCache(self._id_type)
        split_encoding = self._encode_in_pieces([f" {PROBE}".encode()])
        self.can_cut = np.array_equal(
            split_encoding.ids, self._encode_whole([f" {PROBE}"]).ids
        )

    @abstractmethod
    def _encode_whole(self, texts: list[str]) -> EncodedBatch:
        """Encode each text with the underlying library, without adding a prefix or suffix."""

    def _encode_words(self, words: list[str]) -> EncodedBatch:
        """Batch-encode words: join those with leading whitespace, then split by byte length."""
        order = np.argsort([word[0].isspace() for word in words], kind="stable")
        sorted_words = [words[idx] for idx in order]
        n_unprefixed = sum(not word[0].isspace() for word in words)
        starts = range(n_unprefixed, len(words), WORDS_PER_TEXT)
        texts = [
            *sorted_words[:n_unprefixed],
            *("".join(sorted_words[i : i + WORDS_PER_TEXT]) for i in starts),
        ]
        ids = self._encode_whole(texts).ids
        token_offsets = sizes_to_offsets(self._sizes[ids])
        word_offsets = sizes_to_offsets(
            get_lengths([word.encode() for word in sorted_words])
        )
        token_indices = np.searchsorted(token_offsets, word_offsets)
        if not np.array_equal(
            token_offsets.take(token_indices, mode="clip"), word_offsets
        ):
            return self._encode_whole(words)
        ids_by_word = pa.LargeListArray.from_arrays(token_indices, ids).take(
            np.argsort(order)
        )
        return EncodedBatch(
            ids_by_word.flatten().to_numpy(), np.diff(ids_by_word.offsets)
        )

    def safe_cuts(self, joined: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return safe split points: ``text_offsets`` plus word boundaries that no token crosses."""
        data = np.frombuffer(joined + b"\0", np.uint8)
        splits = find_word_boundaries(data[:-1], text_offsets)
        is_safe = ~self._inside_token[data[splits - 1], data[splits]]
        is_safe[np.searchsorted(splits, text_offsets)] = True
        return splits[is_safe]

    def _encode_in_pieces(self, texts: list[bytes]) -> EncodedBatch:
        joined = b"".join(texts)
        text_offsets = sizes_to_offsets(get_lengths(texts))
        splits = self.safe_cuts(joined, text_offsets)
        return self._cache.encode(
            joined, text_offsets, splits, self._encode_words, self._encode_whole
        )

    def encode(self, texts: list[bytes]) -> Tokens:
        """Tokenize valid UTF-8 texts. Special token strings are treated as plain text."""
        if self.can_cut:
            ids, counts = self._encode_in_pieces(texts)
        else:
            ids, counts = self._encode_whole([text.decode() for text in texts])
        sizes = self._sizes[ids]
        id_offsets = sizes_to_offsets(counts)
        byte_offsets = sizes_to_offsets(sizes)[id_offsets]
        decoded_bytes = self._spellings.take(ids).buffers()[2]
        buffers = [None, pa.py_buffer(byte_offsets), decoded_bytes]
        decoded_texts = pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)
        matches_input = pc.equal(decoded_texts, pa.array(texts, pa.large_binary()))
        exact = matches_input.to_numpy(zero_copy_only=False, writable=True)
        exact[np.searchsorted(id_offsets, np.flatnonzero(sizes == 0), "right") - 1] = (
            False
        )
        return Tokens(ids, sizes, counts, exact)


def sections(text: bytes, n_bytes: int, *tokenizers: ByteTokenizer) -> Iterator[bytes]:
    """Split a text into sections without changing its tokenization under any of the tokenizers.

    A section exceeds ``n_bytes`` only if that range has no split point safe for all tokenizers.
    """
    start = 0
    size = n_bytes
    can_split = all(tokenizer.can_cut for tokenizer in tokenizers)
    while can_split and start + size < len(text):
        window, bounds = text[start : start + size], np.array([0, size])
        splits = reduce(
            np.intersect1d,
            [tokenizer.safe_cuts(window, bounds) for tokenizer in tokenizers],
        )
        if last_split := int(splits[splits < size - WINDOW_MARGIN].max(initial=0)):
            yield window[:last_split]
        start = start + last_split
        size = n_bytes if last_split else 2 * size
    yield text[start:]


def _build_byte_decoder() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it encodes.

    Visible Latin-1 characters map to themselves. Other bytes use code points starting at U+0100.
    """
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


class ByteLevelTokenizer(ByteTokenizer):
    """A byte-level tokenizer backed by the ``tokenizers`` library."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        byte_decoder = _build_byte_decoder()
        vocab = self._tokenizer.get_vocab()
        token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_encoded = all(character in byte_decoder for character in token)
            token_bytes[token_id] = (
                bytes(map(byte_decoder.get, token))
                if is_byte_encoded
                else token.encode()
            )
        super().__init__(token_bytes)

    def _encode_whole(self, texts: list[str]) -> EncodedBatch:
        return encode_uncached(self._tokenizer, texts, self._id_type)


class SentencePieceTokenizer(ByteTokenizer):
    """A SentencePiece tokenizer with no dummy prefix; callers add a leading space if needed."""

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(
            model_proto=definition + NO_DUMMY_PREFIX_PROTO
        )
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        super().__init__(list(map(self._spelling, pieces)))

    @staticmethod
    def _spelling(piece: str) -> bytes:
        byte_match = BYTE_PIECE_PATTERN.fullmatch(piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace(SPACE_PIECE, " ").encode()
        )

    def _encode_whole(self, texts: list[str]) -> EncodedBatch:
        ids_by_text = self._model.encode(texts, num_threads=1) if texts else []
        return EncodedBatch(
            np.fromiter(chain.from_iterable(ids_by_text), self._id_type),
            get_lengths(ids_by_text),
        )


def load_tokenizer(filename: str, definition: bytes) -> ByteTokenizer:
    """Load a tokenizer from file contents: byte-level for ``.json``, SentencePiece otherwise."""
    return (
        ByteLevelTokenizer if filename.endswith(".json") else SentencePieceTokenizer
    )(definition)
