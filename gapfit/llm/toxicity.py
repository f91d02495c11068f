"""Toxicity classification by compression distance, with one zstandard dictionary per class.

Every token of a text is compressed with both dictionaries. Its *saving* is the relative reduction
in compressed size under the toxic dictionary versus the non-toxic one, so short and long insults
count equally. A token is a word or a word prefix: with longer inputs, random size differences would
outweigh the few bytes that an insult saves. Toxic documents consist mostly of non-toxic words, so
the toxic dictionary is trained only on discriminative stems.
"""

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.llm.arrays import as_strings, sizes_to_offsets, make_text_udf
from gapfit.llm.training import (
    Logistic,
    binary_labels,
    collect_labelled,
    random_excerpt,
)

# Saving thresholds at which words are counted. Calibration learns a weight for each count.
THRESHOLDS = (2 / 3, 1)
# Maximum words per scoring window, roughly the length of a training example.
WINDOW_WORDS = 1000
TOXIC_DICTIONARY_BYTES = 1 << 14
ORDINARY_DICTIONARY_BYTES = 1 << 16
# Minimum ratio of toxic to non-toxic frequency for a stem to count as toxic.
STEM_RATIO = 12
# A document with this many selected stems is covered and no longer supports selecting more.
STEMS_PER_DOCUMENT = 6
CALIBRATION_FOLDS = 3
MAX_CACHE_ENTRIES = 500_000

_WORD_PATTERN = re.compile(r"\w{1,32}")
# Delimits both tokens and dictionary entries, so a full match costs less than a partial one.
_BOUNDARY_MARKER = b"|#|"
# zstandard stores very short inputs uncompressed, so tokens get compressible trailing padding.
_TAIL_PADDING = bytes(32)
# zstandard also finds no matches in the first and last few bytes of a dictionary.
_MARGIN_PADDING = b"\1" * 8


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a raw-content dictionary, since entropy tables would add noise."""
    params = zstandard.ZstdCompressionParameters(
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=6,
        min_match=6,
        strategy=zstandard.STRATEGY_LAZY2,
    )
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


class CompressionScorer(dict):
    """Lazy cache mapping each word to the number of thresholds that its saving reaches."""

    def __init__(self, toxic_dict: bytes, nontoxic_dict: bytes):
        self.dictionaries = toxic_dict, nontoxic_dict
        compress_toxic = _make_compressor(toxic_dict).compress
        compress_nontoxic = _make_compressor(nontoxic_dict).compress

        @lru_cache(MAX_CACHE_ENTRIES // 4)
        def get_compressed_sizes(token: str) -> tuple[int, int]:
            payload = (
                _BOUNDARY_MARKER + token.encode() + _BOUNDARY_MARKER + _TAIL_PADDING
            )
            return len(compress_toxic(payload)), len(compress_nontoxic(payload))

        self.lengths = get_compressed_sizes
        # The overhead is the compressed size of a token that is covered by a single match.
        entries = toxic_dict.split(_BOUNDARY_MARKER)[1:-1]
        self.overhead = max(
            (get_compressed_sizes(entry.decode())[0] for entry in entries), default=0
        )

    def __reduce__(self):
        return type(self), self.dictionaries

    def __missing__(self, word: str) -> int:
        level = bisect_right(
            THRESHOLDS, max([0, *map(self._best_saving, _WORD_PATTERN.findall(word))])
        )
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(word) <= 64:
            self[word] = level
        return level

    def _saving(self, toxic_size: int, nontoxic_size: int) -> float:
        """Return the relative saving, flooring the denominator as a byte or two may be noise."""
        return (nontoxic_size - toxic_size) / max(
            nontoxic_size - self.overhead, len(_BOUNDARY_MARKER)
        )

    def _best_saving(self, word: str) -> float:
        """Return the best saving of the word or any prefix that fully matches a toxic entry."""
        best = self._saving(*self.lengths(f" {word} "))
        for stem in _stems(word):
            toxic_size, nontoxic_size = self.lengths(stem)
            if toxic_size > self.overhead + len(_BOUNDARY_MARKER):
                break
            if toxic_size <= self.overhead:
                best = max(best, self._saving(toxic_size, nontoxic_size))
        return best

    def evidence(self, words: Sequence[str]) -> list[float]:
        """Return calibration features: the damped percentage of words reaching each threshold.

        The last feature is repeated, discounted if it is based on fewer than three distinct words.
        """
        word_levels = bytes(map(self.__getitem__, words))
        levels = range(1, len(THRESHOLDS) + 1)
        counts = [sum(map(word_levels.count, levels[i:])) for i in range(len(levels))]
        top_matches = re.finditer(bytes([levels[-1]]), word_levels)
        distinct_count = len({words[match.start()] for match in top_matches})
        features = [
            math.sqrt(min(100 * count / (len(words) + 30), 3)) for count in counts
        ]
        return [*features, features[-1] * min(distinct_count / 3, 1)]


def _sliding_word_windows(text: str) -> Iterator[list[str]]:
    """Split a text into evenly sized windows of lowercase words with 50% overlap."""
    words = text.lower().split()
    num_strides = max(2, math.ceil(2 * len(words) / WINDOW_WORDS))
    offsets = [i * len(words) // num_strides for i in range(num_strides + 1)]
    return (words[start:end] for start, end in zip(offsets, offsets[2:]))


@dataclass(frozen=True)
class ToxicityModel:
    """A compression scorer and the calibration that maps its features to probabilities."""

    savings: CompressionScorer
    calibration: Logistic

    def transform(self, docs: DataFrame) -> DataFrame:
        """Append each text's toxicity probability ``score`` and ``predicted`` (1 if score >= 0.5).

        The score is the maximum over all windows, so clean text cannot dilute a toxic passage; a
        null or empty text has no toxic tokens. Rows are scored independently, so null ids,
        duplicate rows and empty input pass through. Existing columns with either name are replaced.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            features = [
                [*map(self.savings.evidence, _sliding_word_windows(text))]
                for text in as_strings(texts)
            ]
            probs = self.calibration.chance(np.concatenate(features))
            return pa.array(
                np.maximum.reduceat(probs, sizes_to_offsets([*map(len, features)])[:-1])
            )

        scored_df = docs.withColumn(
            "score", make_text_udf(score_batch, "double")("text")
        )
        return scored_df.withColumn("predicted", F.expr("int(score >= 0.5)"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    example_chars: int = 4000,
) -> ToxicityModel:
    """Fit ``labels.toxic`` on at most `max_examples` excerpts of `example_chars` characters.

    Calibration uses out-of-fold features to avoid leakage. Null and tied labels are ignored, and
    excerpts are deduplicated. If there are no toxic examples, every score is 0.
    """
    excerpts_df = docs.where("text IS NOT NULL").select(
        "doc_id", random_excerpt(example_chars).alias("text")
    )
    sample = collect_labelled(excerpts_df, binary_labels(labels, "toxic"), max_examples)
    examples = list({row.text: row for row in sample}.values())
    doc_words = [
        sorted(set(_WORD_PATTERN.findall(row.text.lower()))) for row in examples
    ]
    is_toxic = np.array([row.label for row in examples], bool)

    def train_scorer(mask: np.ndarray) -> CompressionScorer:
        toxic_idx = np.flatnonzero(mask & is_toxic)
        nontoxic_idx = np.flatnonzero(mask & ~is_toxic)
        return _train_dictionaries(
            [doc_words[i] for i in toxic_idx], [doc_words[i] for i in nontoxic_idx]
        )

    fold_ids = np.arange(len(examples)) % CALIBRATION_FOLDS
    scorer = train_scorer(fold_ids >= 0)
    if not is_toxic.any():
        return ToxicityModel(scorer, Logistic(np.zeros(len(THRESHOLDS) + 1), -np.inf))
    fold_scorers = [train_scorer(fold_ids != fold) for fold in range(CALIBRATION_FOLDS)]
    features = np.array(
        [
            fold_scorers[fold].evidence(row.text.lower().split())
            for fold, row in zip(fold_ids, examples)
        ]
    )
    sample_weight = np.array([row.weight for row in examples])
    return ToxicityModel(scorer, Logistic.fit(features, is_toxic, sample_weight))


def _stems(word: str) -> Iterator[str]:
    """Yield prefixes of the space-padded word that are long enough for zstandard to compress."""
    padded = f" {word} "
    return (padded[:end] for end in range(5, min(len(padded), 13) + 1))


def _train_dictionaries(
    toxic_docs: list[list[str]], nontoxic_docs: list[list[str]]
) -> CompressionScorer:
    """Train both dictionaries from the distinct words of each toxic and non-toxic document."""
    nontoxic_word_counts = Counter(word for words in nontoxic_docs for word in words)
    stem_postings = _select_toxic_stems(toxic_docs, nontoxic_word_counts)
    toxic_prefixes = tuple(stem_postings)
    tokens = (f" {word} " for word, _ in reversed(nontoxic_word_counts.most_common()))
    occurrences = sorted(
        (doc_id, stem) for stem, doc_ids in stem_postings.items() for doc_id in doc_ids
    )
    return CompressionScorer(
        _train_dictionary([stem for _, stem in occurrences], TOXIC_DICTIONARY_BYTES),
        _train_dictionary(
            [token for token in tokens if not token.startswith(toxic_prefixes)],
            ORDINARY_DICTIONARY_BYTES,
        ),
    )


def _select_toxic_stems(
    toxic_docs: list[list[str]], nontoxic_word_counts: Counter
) -> dict[str, list[int]]:
    """Map each discriminative stem to the indices of the toxic documents that contain it.

    Stems are selected greedily by frequency ratio, and each must occur in at least two documents
    that are not yet covered. This excludes harmless rare words from a toxic document that has many
    near-duplicates.
    """
    word_postings = defaultdict(list)
    stem_postings = defaultdict(list)
    nontoxic_stem_counts = Counter()
    for doc_id, words in enumerate(toxic_docs):
        for word in words:
            word_postings[word].append(doc_id)
    for word, doc_ids in word_postings.items():
        for stem in _stems(word):
            stem_postings[stem] += doc_ids
    for word, count in nontoxic_word_counts.items():
        for stem in _stems(word):
            if stem not in stem_postings:
                break
            nontoxic_stem_counts[stem] += count

    min_ratio = (
        STEM_RATIO * sum(map(len, toxic_docs)) / max(1, nontoxic_word_counts.total())
    )
    ratios = {
        stem: len(doc_ids) / (nontoxic_stem_counts[stem] + 1)
        for stem, doc_ids in stem_postings.items()
    }
    candidates = [
        stem
        for stem in ratios
        if ratios[stem] >= min_ratio and len(stem_postings[stem]) > 1
    ]
    selected = {}
    stems_per_doc = np.zeros(len(toxic_docs), int)
    for stem in sorted(candidates, key=lambda stem: (-ratios[stem], -len(stem), stem)):
        doc_ids = np.unique(stem_postings[stem])
        if np.count_nonzero(stems_per_doc[doc_ids] < STEMS_PER_DOCUMENT) < 2:
            continue
        covered_count = sum(
            len(postings)
            for other, postings in selected.items()
            if other.startswith(stem)
        )
        if not stem.startswith(tuple(selected)) and 2 * covered_count <= len(
            stem_postings[stem]
        ):
            selected[stem] = stem_postings[stem]
            stems_per_doc[doc_ids] += 1
    return selected


def _train_dictionary(tokens: list[str], max_bytes: int) -> bytes:
    """Train a dictionary, dropping the tokens that training truncated or duplicated.

    The freed space is filled with omitted tokens, in reverse input order. If all tokens fit within
    `max_bytes`, training is skipped and they are used directly.
    """
    entries = [token.encode() for token in tokens]
    samples = [
        _BOUNDARY_MARKER.join(entries[i : i + 8]) + _BOUNDARY_MARKER
        for i in range(0, len(entries), 8)
    ]
    content = b"".join(samples)
    if len(content) > max_bytes:
        content = zstandard.train_dictionary(
            max_bytes, samples, k=256, d=8, split_point=1.0
        ).as_bytes()
    intact_entries = filter(set(entries).__contains__, content.split(_BOUNDARY_MARKER))
    ranked = list(dict.fromkeys([*intact_entries, *reversed(entries)]))
    num_entries = bisect_right(
        list(accumulate(len(entry + _BOUNDARY_MARKER) for entry in ranked)), max_bytes
    )
    return _BOUNDARY_MARKER.join(
        [_MARGIN_PADDING, *ranked[:num_entries], _MARGIN_PADDING]
    )
