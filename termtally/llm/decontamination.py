"""Detect training documents that contain benchmark items.

Items are indexed with BM25, with long items split into sections, and every document passage is
used as a query. Passages are twice as long as the longest section and overlap by half, so a copied
section is fully contained in one of them. Retrieved candidates are then verified by word n-gram
overlap, and the overlap with the item's question and answer is measured. The index is sent to the
executors, so the documents are not shuffled.
"""

import json
import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from termtally.llm.arrays import (
    sizes_to_offsets,
    distinct,
    group_indices_by_key,
    sizes_to_parent_indices,
    get_lengths,
)
from termtally.llm.bm25 import InvertedIndex, CollectionStats
from termtally.llm.frames import (
    document_key_columns,
    apply_text_udf,
    select_as,
    store,
    text_or_empty,
    restore_input_columns,
    nest_input_columns,
)
from termtally.llm.words import Words, split_words
from termtally.operators.joins import get_broadcast_threshold, broadcast_if_small

log = logging.getLogger(__name__)

LEAKS_TYPE = (
    "array<struct<item_id: bigint, score: double, "
    "question_overlap: double, answer_overlap: double>>"
)
# Non-ASCII punctuation: Latin-1 symbols, and the general, CJK and full-width blocks.
UNICODE_PUNCTUATION_RANGES = (
    r"\x80-\xbf\u2000-\u206f\u3000-\u303f\uff01-\uff0f\uff1a-\uff20\uff5b-\uff65"
)
# Scripts written without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
PUNCTUATION_OR_UNSPACED_PATTERN = re.compile(
    f"[{UNICODE_PUNCTUATION_RANGES}{UNSPACED_SCRIPT_RANGES}]"
)
IS_UNSPACED_SCRIPT = re.compile(f"[{UNSPACED_SCRIPT_RANGES}]").match
PUNCTUATION_TO_SPACE_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
INDEX_BYTES_PER_TEXT_BYTE = 8


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a passage as a leak of a benchmark item.

    Attributes:
        min_score: the minimum BM25 retrieval score, as a fraction of the section's self-score.
        min_overlap: the minimum fraction of the retrieved section covered by shared n-grams.
        run_words: the n-gram size in words. A shorter item must match in full, as one n-gram.
        min_words: an item with fewer words than this is skipped, unless it meets ``min_chars``.
        min_chars: the same minimum in alphanumeric characters. For items below both minimums,
            a leak is indistinguishable from a chance match.
        question_words: the minimum length for a question to count as a leak without its answer.
        section_words: the maximum length of an indexed section. Longer texts are split into
            sections that overlap by half, so a quotation of 1.5 times this length is always found.
    """

    min_score: float = 0.5
    min_overlap: float = 0.6
    run_words: int = 5
    question_words: int = 13
    section_words: int = 64
    min_words: int = 4
    min_chars: int = 16

    def __post_init__(self):
        if not (0 < self.min_score <= 1 and 0 < self.min_overlap <= 1):
            raise ValueError("the least score and overlap must be in (0, 1]")
        if not 0 < self.run_words < self.section_words:
            raise ValueError(
                "a run has at least one word, and a section more than a run"
            )


class _Item(NamedTuple):
    """A benchmark item, stored as the word hashes of its question followed by its answer."""

    item_id: int | None
    words: np.ndarray
    n_question: int

    @classmethod
    def parse(
        cls, rows: Sequence[Sequence], criteria: LeakCriteria
    ) -> list["_Item | None"]:
        """Parse each (id, question, answer) row into an item, or None if too short to search."""
        words = split_normalized_words([part for _, *parts in rows for part in parts])
        offsets = sizes_to_offsets(words.counts).tolist()
        items = []
        for (item_id, *parts), start, answer_start, end in zip(
            rows, *(offsets[i::2] for i in range(3))
        ):
            is_searchable = end - start >= criteria.min_words or (
                sum(map(str.isalnum, "".join(parts))) >= criteria.min_chars
            )
            n_question = end - start - (end - answer_start or (end - start) // 4)
            item = cls(item_id, words.hashes[start:end], n_question)
            items.append(item if is_searchable and end > start else None)
        return items

    def sections(self, criteria: LeakCriteria) -> list[np.ndarray]:
        """Return bounded-size sections to index for the full item and for its question alone."""
        size = criteria.section_words
        ends = [len(self.words)]
        if self.n_question >= criteria.question_words:
            ends.append(self.n_question)
        stops = {
            min(start + size, end) for end in ends for start in range(0, end, size // 2)
        }
        return [self.words[max(stop - size, 0) : stop] for stop in sorted(stops)]


def split_normalized_words(texts: Sequence[str]) -> Words:
    """Split texts into words, ignoring case and punctuation, which often differ between copies.

    In scripts written without spaces, each character is treated as a word.
    """

    def replace_char(match: re.Match) -> str:
        return f" {match[0]} " if IS_UNSPACED_SCRIPT(match[0]) else " "

    lowercased = (text.lower() for text in texts)
    spaced = (
        (
            text
            if text.isascii()
            else PUNCTUATION_OR_UNSPACED_PATTERN.sub(replace_char, text)
        )
        for text in lowercased
    )
    return split_words(
        [text.encode().translate(PUNCTUATION_TO_SPACE_TABLE) for text in spaced]
    )


class _NgramCache:
    """The word n-grams of a text, computed lazily and cached for each n-gram size."""

    def __init__(self, words: np.ndarray, ngram_size: int):
        self._hashes = words.tolist()
        self._run_words = ngram_size
        self._of_length = {}

    def cover(self, words: np.ndarray) -> bytearray:
        """Return a mask of the ``words`` covered by an n-gram that also occurs in this text."""
        n = min(self._run_words, len(words))
        covered = bytearray(len(words))
        if n not in self._of_length:
            self._of_length[n] = set(_hash_ngrams(self._hashes, n))
        for start, ngram in enumerate(_hash_ngrams(words.tolist(), n)):
            if ngram in self._of_length[n]:
                covered[start : start + n] = b"\1" * n
        return covered


def _hash_ngrams(hashes: list[int], n: int) -> Iterator[int]:
    return map(hash, zip(*(hashes[offset:] for offset in range(n))))


class LeakMatcher:
    """Indexes benchmark items and searches texts for them.

    An item without an answer is treated as a completion task, with its last quarter as the answer.
    """

    def __init__(
        self,
        items: Sequence[Row],
        criteria: LeakCriteria,
        global_stats: CollectionStats | None = None,
        max_section_length: int = 0,
    ):
        """When sharding, ``global_stats`` and ``max_section_length`` describe all shards."""
        self._criteria = criteria
        self._items = [item for item in _Item.parse(items, criteria) if item]
        self.n_left_out = len(items) - len(self._items)
        sections_by_item = [item.sections(criteria) for item in self._items]
        self._sections = [
            section for sections in sections_by_item for section in sections
        ]
        if self._sections:
            self._item_of, lengths = sizes_to_parent_indices(
                get_lengths(sections_by_item)
            ), get_lengths(self._sections)
            self._index = InvertedIndex(
                Words(np.concatenate(self._sections), lengths), global_stats
            )
            self._stride = max(max_section_length, lengths.max())

    def leaks(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return each text's leaks as (item id, best score, question overlap, answer overlap)."""
        words = split_normalized_words(texts)
        best_scores = [{} for _ in texts]
        for text_idx, section_idx, score, ngrams in (
            self._retrieve(words) if self._sections else ()
        ):
            if (
                _flagged_fraction(ngrams.cover(self._sections[section_idx]))
                >= self._criteria.min_overlap
            ):
                item_idx = self._item_of[section_idx]
                best_scores[text_idx][item_idx] = max(
                    best_scores[text_idx].get(item_idx, 0.0), score
                )
        hashes_by_text = np.split(words.hashes, sizes_to_offsets(words.counts)[1:-1])
        return [
            self._measure(hashes, scores) if scores else []
            for hashes, scores in zip(hashes_by_text, best_scores)
        ]

    def _retrieve(self, words: Words) -> Iterator[tuple[int, int, float, _NgramCache]]:
        """Query the index with every passage. Passage ``i`` spans strides ``i`` and ``i + 1``."""
        stride = self._stride
        n_passages = np.maximum(-(-words.counts // stride) - 1, 1)
        word_offsets = sizes_to_offsets(words.counts)
        passage_offsets = sizes_to_offsets(n_passages)
        term_ids = self._index.term_numbers(words.hashes)
        known_positions = np.flatnonzero(term_ids >= 0)
        text_idx = sizes_to_parent_indices(words.counts)[known_positions]
        stride_idx = (known_positions - word_offsets[text_idx]) // stride
        local_passages = np.maximum(stride_idx - 1, 0), np.minimum(
            stride_idx, n_passages[text_idx] - 1
        )
        keys = [
            (passage_offsets[text_idx] + idx) << 32 | term_ids[known_positions]
            for idx in local_passages
        ]
        pairs = distinct(np.concatenate(keys))
        hits = self._index.search(
            pairs >> 32, pairs & 0xFFFFFFFF, self._criteria.min_score
        )

        passage_to_text = sizes_to_parent_indices(n_passages)
        for hit_indices in group_indices_by_key(hits.queries):
            passage_idx = hits.queries[hit_indices[0]]
            text_idx = passage_to_text[passage_idx]
            start = (
                word_offsets[text_idx]
                + (passage_idx - passage_offsets[text_idx]) * stride
            )
            passage_hashes = words.hashes[
                start : min(start + 2 * stride, word_offsets[text_idx + 1])
            ]
            ngrams = _NgramCache(passage_hashes, self._criteria.run_words)
            for section_idx, score in zip(
                hits.items[hit_indices].tolist(), hits.scores[hit_indices].tolist()
            ):
                yield text_idx, section_idx, round(score, 9), ngrams

    def _measure(
        self, word_hashes: np.ndarray, scores: dict[int, float]
    ) -> list[tuple]:
        """Compute each scored item's question and answer overlap against the full text."""
        ngrams = _NgramCache(word_hashes, self._criteria.run_words)
        leaks = []
        for item_idx, score in scores.items():
            item = self._items[item_idx]
            covered = ngrams.cover(item.words)
            question_mask = covered[: item.n_question]
            answer_mask = covered[item.n_question :]
            leaks.append(
                (
                    item.item_id,
                    score,
                    _flagged_fraction(question_mask),
                    _flagged_fraction(answer_mask),
                )
            )
        return leaks


def _flagged_fraction(flags: bytearray) -> float:
    return flags.count(1) / max(len(flags), 1)


def _normalize_items(items: DataFrame) -> DataFrame:
    question_col = "question" if "question" in items.columns else "text"
    answer = text_or_empty("answer") if "answer" in items.columns else F.lit("")
    item_id = F.col("item_id").cast("bigint")
    return select_as(
        items, item_id=item_id, question=text_or_empty(question_col), answer=answer
    )


def _hash_section_words(criteria: LeakCriteria) -> Column:
    """Return a column with the word hashes of each section of the row's item."""

    def hash_sections(texts: list[bytes]) -> dict:
        items = _Item.parse([(None, *json.loads(text)) for text in texts], criteria)
        sections_by_item = (item.sections(criteria) if item else [] for item in items)
        return {
            "sections": [
                [words.view(np.int64) for words in sections]
                for sections in sections_by_item
            ]
        }

    item_json = F.to_json(F.array("question", "answer"))
    return apply_text_udf(hash_sections, "sections array<array<bigint>>", item_json)[
        "sections"
    ]


def unsearchable_items(
    items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the ``item_id``, ``question`` and ``answer`` of items too short to search for."""
    return _normalize_items(items).filter(F.size(_hash_section_words(criteria)) == 0)


def _build_shard_matchers(
    items: DataFrame, criteria: LeakCriteria, max_bytes: int
) -> Iterator[LeakMatcher]:
    """Shard the items by size and yield a matcher per shard, using global BM25 statistics."""

    def collect_sorted(shard_df: DataFrame) -> list[Row]:
        # Items of similar length have similar weights, so sorting keeps block-max bounds tight.
        return sorted(
            shard_df.collect(),
            key=lambda row: (len(row.question + row.answer), row[1:]),
        )

    n_bytes = items.agg(
        F.sum(F.octet_length("question") + F.octet_length("answer") + 16)
    ).first()
    n_shards = (n_bytes[0] or 0) // max_bytes + 1
    items = items.distinct()
    if n_shards == 1:
        yield LeakMatcher(collect_sorted(items), criteria)
        return
    shard = F.pmod(F.xxhash64(*items.columns), n_shards).alias("shard")
    item_sections_df = items.select(
        shard, _hash_section_words(criteria).alias("sections")
    )
    sections_df = store(
        item_sections_df.select("shard", F.explode("sections").alias("words"))
    )
    length = F.size("words")
    n_sections, avg_length, max_length = sections_df.agg(
        F.count("*"), F.avg(length), F.max(length)
    ).first()
    postings_df = sections_df.select(
        "shard", F.explode(F.array_distinct("words")).alias("word")
    )
    doc_freq = F.sum("count").over(Window.partitionBy("word")).alias("df")
    frequencies_df = store(
        postings_df.groupBy("shard", "word").count().select("shard", "word", doc_freq)
    )
    for shard_id in range(n_shards):
        shard_freqs = frequencies_df.filter(F.col("shard") == shard_id).toArrow()
        hashes = shard_freqs["word"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        global_stats = CollectionStats(
            n_sections, avg_length, hashes[order], shard_freqs["df"].to_numpy()[order]
        )
        yield LeakMatcher(
            collect_sorted(items.filter(shard == shard_id)),
            criteria,
            global_stats,
            max_length,
        )


def _detect_leaks(matcher: LeakMatcher) -> Column:
    def search(texts: list[bytes]) -> dict:
        return {
            "leaks": matcher.leaks([text.decode(errors="replace") for text in texts])
        }

    if matcher.n_left_out:
        log.warning(
            "%d items are too short to leak; see unsearchable_items", matcher.n_left_out
        )
    return apply_text_udf(search, f"leaks {LEAKS_TYPE}")["leaks"]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    max_index_bytes: int | None = None,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, with each leak's item id, BM25 score and overlaps.

    ``items`` needs an ``item_id`` and a ``question`` (or ``text``) column; ``answer`` is optional.
    Each index shard holds about ``max_index_bytes`` of item text, by default as much as the
    broadcast threshold allows. Each extra shard adds a scan of the documents but does not affect
    the results.

    Null texts, questions and answers are treated as empty, and null ids are passed through. Items
    are deduplicated, and duplicate documents get the same result. If there are no items, no
    document is flagged. Items too short to distinguish from chance matches are skipped and counted
    in a warning; use ``unsearchable_items`` to list them.
    """
    budget_bytes = (
        get_broadcast_threshold(docs.sparkSession) // INDEX_BYTES_PER_TEXT_BYTE
    )
    matchers = _build_shard_matchers(
        _normalize_items(items), criteria, max_index_bytes or max(budget_bytes, 1 << 20)
    )
    nested_df = nest_input_columns(
        docs, **document_key_columns(), leaks=_detect_leaks(next(matchers))
    )
    extra_scans = (
        select_as(docs, **document_key_columns(), more=_detect_leaks(matcher))
        for matcher in matchers
    )
    leaks = F.col("leaks")
    if shard_leak_dfs := [
        store(df.withColumn("more", F.explode("more"))) for df in extra_scans
    ]:
        leaks_by_document = reduce(DataFrame.union, shard_leak_dfs).groupBy(
            "doc", "version"
        )
        extra_leaks_df = store(
            leaks_by_document.agg(F.collect_set("more").alias("more"))
        )
        nested_df = nested_df.join(
            broadcast_if_small(extra_leaks_df), ["doc", "version"], "left"
        )
        leaks = F.coalesce(F.concat(leaks, "more"), leaks)
    return restore_input_columns(
        nested_df, contaminated=F.size(leaks) > 0, leaks=F.sort_array(leaks)
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the remaining rows unchanged."""
    nested_df = nest_input_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return (
        find_leaks(nested_df, items, criteria)
        .filter(~F.col("contaminated"))
        .select("row.*")
    )
