"""Encode text as token ids using a ``tokenizers`` vocabulary."""

import os
from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from termtally.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sliding_uint64_view,
    chunk_by_size,
    concat_ranges,
    get_lengths,
)
from termtally.llm.frames import (
    nondeterministic_arrow_udf,
    text_or_empty,
    iter_text_chunks,
)
from termtally.llm.vocabularies import read_vocabulary
from termtally.llm.words import LOW_BYTE_MASKS

CALL_CHARS = 16 << 10
WORDS_PER_TEXT = 128
CACHE_BITS = 21
CACHE_IDS = 1 << 24
LONGEST_CACHED = 15
PROBE = "It's  two, e.g. \n\n\t(more)... Été, Straße. 1,5 x.,y ΟΔΟΣ \N{COMBINING TILDE}a 語. "


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, with the token count of each text."""

    ids: np.ndarray
    counts: np.ndarray


EncodeFn = Callable[[list[str]], EncodedBatch]


class WordCache:
    """A fixed-size, direct-mapped cache from text segments to token ids.

    Each slot stores a segment's bytes and length, plus a reference to its ids in a shared pool.
    On a hash collision, the new segment evicts the existing entry.
    """

    def __init__(self, id_type: np.dtype):
        self._id_type = id_type
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros((1 << CACHE_BITS, 3), np.uint64)
        self._pool = array(self._id_type.char)

    def _add_to_pool(
        self, segments: pa.Array, encode_words: EncodeFn, encode_other: EncodeFn
    ) -> np.ndarray:
        """Tokenize segments into the pool and return references packed as ``offset << 32 | count``."""
        dict_encoded = segments.dictionary_encode()
        is_word = pc.utf8_is_alpha(pc.ascii_ltrim_whitespace(dict_encoded.dictionary))
        is_word = is_word.to_numpy(zero_copy_only=False)
        pool_refs = np.empty(len(is_word), np.uint64)
        for mask, encode in ((is_word, encode_words), (~is_word, encode_other)):
            ids, counts = encode(dict_encoded.dictionary.filter(mask).to_pylist())
            pool_refs[mask] = (
                len(self._pool) + sizes_to_offsets(counts)[:-1] << 32 | counts
            )
            self._pool.frombytes(ids.tobytes())
        return pool_refs[dict_encoded.indices.to_numpy()]

    def encode(
        self,
        buffer: bytes,
        text_offsets: np.ndarray,
        segment_offsets: np.ndarray,
        encode_words: EncodeFn,
        encode_other: EncodeFn,
    ) -> EncodedBatch:
        """Encode each text in ``buffer`` by concatenating the token ids of its segments.

        Cache misses use ``encode_words`` if alphabetic after leading whitespace, else ``encode_other``.
        """
        if len(self._pool) > CACHE_IDS:
            self._forget()
        starts = segment_offsets[:-1]
        sizes = np.diff(segment_offsets)
        view = sliding_uint64_view(buffer + bytes(8))
        head = view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        tail = view[starts + 8] & LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
        tail |= np.minimum(sizes, LONGEST_CACHED + 1).view(np.uint64) << 56
        slots = (
            ((head ^ head >> 29) * GOLDEN_GAMMA + tail) * GOLDEN_GAMMA
            >> 64 - CACHE_BITS
        ).view(np.int64)

        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero((entries[:, 0] != head) | (entries[:, 1] != tail))
        segments = pa.LargeStringArray.from_buffers(
            len(starts), *map(pa.py_buffer, (segment_offsets, buffer))
        )
        new_refs = self._add_to_pool(segments.take(misses), encode_words, encode_other)
        entries[misses] = np.column_stack([head[misses], tail[misses], new_refs])
        cacheable = misses[sizes[misses] <= LONGEST_CACHED]
        self._slots[slots[cacheable]] = entries[cacheable]

        pool_refs = entries[:, 2].astype(np.int64)
        counts = pool_refs & 0xFFFFFFFF
        ids = np.frombuffer(self._pool, self._id_type)[
            concat_ranges(pool_refs >> 32, counts)
        ]
        return EncodedBatch(
            ids,
            np.diff(
                sizes_to_offsets(counts)[np.searchsorted(segment_offsets, text_offsets)]
            ),
        )


def encode_uncached(
    tokenizer: Tokenizer, texts: list[str], id_type: np.dtype
) -> EncodedBatch:
    """Encode texts directly with the tokenizer, without adding special tokens."""
    ids, counts = array(id_type.char), []
    for chunk in chunk_by_size(get_lengths(texts) + 64, CALL_CHARS):
        for encoding in tokenizer.encode_batch_fast(
            texts[chunk], add_special_tokens=False
        ):
            ids.fromlist(encoding.ids)
            counts.append(len(encoding))
    return EncodedBatch(np.frombuffer(ids, id_type), np.array(counts, np.int64))


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word.

    Most tokenizers never merge across the start of whitespace, or between a letter and a following
    period or comma. Texts are split at these boundaries and only cache misses are tokenized, which
    is several times faster than tokenizing every word. Falls back to encoding whole texts if
    splitting changes the output for a probe text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        self.n_ids = max(vocab.values()) + 1
        self.id_type = np.dtype(np.uint16 if self.n_ids <= 1 << 16 else np.uint32)
        self._ends_word = np.zeros(self.n_ids, bool)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if suffix and all(byte + suffix in vocab for byte in ByteLevel.alphabet()):
            self._ends_word[
                [i for token, i in vocab.items() if token.endswith(suffix)]
            ] = True
        self._cache = WordCache(self.id_type)

        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([PROBE, *added_tokens, PROBE])
        segmented_result = self._encode_in_pieces([probe.encode()])
        self.can_cut = np.array_equal(
            segmented_result.ids, self._encode_whole([probe]).ids
        )

    def encode(self, texts: list[bytes]) -> EncodedBatch:
        """Encode valid UTF-8 texts without adding special tokens."""
        if self.can_cut:
            return self._encode_in_pieces(texts)
        return self._encode_whole([text.decode() for text in texts])

    def _encode_whole(self, texts: list[str]) -> EncodedBatch:
        return encode_uncached(self._tokenizer, texts, self.id_type)

    def _encode_words(self, words: list[str]) -> EncodedBatch:
        """Encode words, concatenating them to halve the cost if end-of-word tokens delimit them."""
        if self._ends_word.any():
            batch_starts = range(0, len(words), WORDS_PER_TEXT)
            ids, _ = self._encode_whole(
                [" ".join(words[i : i + WORDS_PER_TEXT]) for i in batch_starts]
            )
            word_ends = np.flatnonzero(self._ends_word[ids])
            if len(word_ends) == len(words):
                return EncodedBatch(ids, np.diff(word_ends, prepend=-1))
        return self._encode_whole(words)

    def _encode_in_pieces(self, texts: list[bytes]) -> EncodedBatch:
        buffer = b"".join(texts)
        text_offsets = sizes_to_offsets(get_lengths(texts))
        segment_offsets = find_word_boundaries(
            np.frombuffer(buffer, np.uint8), text_offsets
        )
        return self._cache.encode(
            buffer,
            text_offsets,
            segment_offsets,
            self._encode_words,
            self._encode_whole,
        )


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_punct = (data == ord(".")) | (data == ord(","))
    # Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
    may_end_space = is_space.copy()
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= data[:-2] - np.uint8(0xE1) < 3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_space[1:] & ~may_end_space[:-1] | is_punct[1:] & is_letter[:-1]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Vocabulary:
    """A tokenizer file and its end-of-document token id."""

    def __init__(self, file: str = "word_bpe_49k.json", end_id: int = 2):
        self.file, self.end_id = file, end_id
        self._definition = read_vocabulary(file)
        encoder = CachingEncoder(self._definition)
        self.n_ids = encoder.n_ids
        self.id_type = encoder.id_type
        if not 0 <= end_id < self.n_ids:
            raise ValueError(f"{file} has no id {end_id}")

    def packed_ids(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return each text's token ids followed by ``end_id``, as a binary-packed ``id_type`` array."""
        broadcast_state = spark.sparkContext.broadcast({"definition": self._definition})
        end_id = self.end_id

        def get_encoder() -> CachingEncoder:
            """Return the worker's encoder, stored on the broadcast so its cache persists across tasks."""
            if "encoder" not in broadcast_state.value:
                # Each task has one core, but the library would start a thread per visible core.
                os.environ["TOKENIZERS_PARALLELISM"] = "false"
                broadcast_state.value["encoder"] = CachingEncoder(
                    broadcast_state.value["definition"]
                )
            return broadcast_state.value["encoder"]

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for texts in iter_text_chunks(batch):
                    ids, counts = get_encoder().encode(texts.to_pylist())
                    terminated_ids = np.insert(ids, np.cumsum(counts), end_id)
                    offsets = (sizes_to_offsets(counts + 1) * ids.itemsize).astype(
                        np.int32
                    )
                    buffers = [
                        None,
                        pa.py_buffer(offsets),
                        pa.py_buffer(terminated_ids),
                    ]
                    yield pa.Array.from_buffers(pa.binary(), len(counts), buffers)

        valid_text = F.make_valid_utf8(text_or_empty(text)).cast("binary")
        return nondeterministic_arrow_udf(encode, "binary")(valid_text)
