"""Task-local phrase counting, either of all single words or of only the phrases that a search requests."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast

from gatewright.llm.arrays import GOLDEN_GAMMA, mix64
from gatewright.llm.binned_counts import partition_counts
from gatewright.llm.texts import Texts, find_words, split_batches

# Keys are phrase + ``KEY_SEPARATOR`` (never part of a phrase) + language. One column aggregates faster than two.
KEY_SEPARATOR = " \n"
# Placeholder phrase used in the key of the total word count.
TOTAL_WORDS_KEY = ""

# Phrases never span a piece delimiter. Word delimiters only separate words.
PIECE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
IN_WORD, BETWEEN_WORDS, BETWEEN_PIECES = range(3)
BYTE_CLASSES = bytes(
    (
        BETWEEN_PIECES
        if byte in PIECE_DELIMITERS
        else BETWEEN_WORDS if byte in WORD_DELIMITERS else IN_WORD
    )
    for byte in range(256)
)
# XOR masks applied to a phrase's hash to request its extensions or its own count.
GROW, COUNT = ~np.uint64(0), GOLDEN_GAMMA
# Counts are pre-aggregated over this many bytes of text before the task emits them.
SUMMED_BYTES = 1 << 21


class TokenizedBatch:
    """The words of a batch of ``lang`` and ``text`` rows, indexed consecutively across the batch.

    ``room`` holds the number of words from each word to the end of its piece, inclusive.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        texts = Texts.of(pc.ascii_lower(batch["text"]))
        byte_classes = np.frombuffer(
            texts.data.tobytes().translate(BYTE_CLASSES), np.uint8
        )
        self.words = words = find_words(texts, byte_classes == IN_WORD)
        languages = batch["lang"].dictionary_encode()
        self.languages = languages.dictionary.to_pylist()
        self.language = np.repeat(languages.indices.to_numpy(), np.diff(words.offsets))

        is_piece_start = np.zeros(len(words.starts) + 1, bool)
        is_piece_start[
            np.searchsorted(
                words.starts, np.flatnonzero(byte_classes == BETWEEN_PIECES)
            )
        ] = is_piece_start[words.offsets] = True
        bounds = np.flatnonzero(is_piece_start)
        self.opens_piece = is_piece_start[:-1]
        self.room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(
            len(words.starts)
        )

        split_offsets = np.append(
            np.column_stack([words.starts, words.ends]), len(texts.data)
        )
        self._words_and_gaps = Texts(texts.data, split_offsets).to_arrow()

    def phrases(
        self,
        max_length: int,
        predicate: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple]:
        """Yield ``(length, starts, hashes)`` for each phrase length. Hashes are seeded with the language.

        If ``predicate`` is given, only phrases whose hashes satisfy it are yielded and extended.
        """
        starts = np.arange(len(self.room))
        hashes = np.array(
            list(map(xxhash.xxh3_64_intdigest, self.languages)), np.uint64
        )[self.language]
        for length in range(1, max_length + 1):
            hashes = mix64(hashes + self.words.hashes[length - 1 :][starts])
            if predicate:
                accepted = np.flatnonzero(predicate(hashes))
                starts = starts[accepted]
                hashes = hashes[accepted]
            yield length, starts, hashes
            extendable = np.flatnonzero(self.room[starts] > length)
            starts = starts[extendable]
            hashes = hashes[extendable]

    def count(
        self, starts: np.ndarray, length: int
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Count the phrases of ``length`` words at ``starts``. Also return one example start per distinct phrase."""
        words = [
            self._words_and_gaps.take(2 * (starts + offset)) for offset in range(length)
        ]
        suffixes = pa.array(
            [KEY_SEPARATOR.removeprefix(" ") + language for language in self.languages],
            pa.large_binary(),
        )
        keys = pc.binary_join_element_wise(
            *words, suffixes.take(self.language[starts]), pa.scalar(b" ", suffixes.type)
        )
        keys = keys.dictionary_encode()
        key_indices = keys.indices.to_numpy()
        example_starts = np.zeros(len(keys.dictionary), np.int64)
        example_starts[key_indices] = starts
        distinct_keys = keys.dictionary.cast(pa.string(), safe=False)
        return (
            pa.record_batch({"key": distinct_keys, "count": np.bincount(key_indices)}),
            example_starts,
        )

    def count_with_hashes(
        self, starts: np.ndarray, length: int
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the same counts as ``count``, along with the hash of each phrase."""
        counts, example_starts = self.count(starts, length)
        hashes = np.zeros(len(example_starts), np.uint64)
        for offset in range(length):
            hashes = mix64(hashes + self.words.hashes[example_starts + offset])
        return counts, hashes


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for every word, plus per-language totals under ``TOTAL_WORDS_KEY``."""
    for batch in split_batches(batches, SUMMED_BYTES):
        tokenized = TokenizedBatch(batch)
        yield tokenized.count(np.arange(len(tokenized.room)), 1)[0]
        keys = [
            TOTAL_WORDS_KEY + KEY_SEPARATOR + language
            for language in tokenized.languages
        ]
        yield pa.record_batch(
            {"key": keys, "count": np.bincount(tokenized.language, minlength=len(keys))}
        )


def questions(
    max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the query hashes to extend each phrase in ``text``, count its suffixes, and match the prefixes of both."""
    for batch in split_batches(batches):
        tokenized = TokenizedBatch(batch)
        for length, starts, hashes in tokenized.phrases(max_words - 1):
            is_phrase_start = tokenized.opens_piece[starts]
            remaining_words = tokenized.room[starts]
            is_relevant = is_phrase_start | (remaining_words > 1)
            request_hashes = (hashes ^ np.where(is_phrase_start, GROW, COUNT))[
                is_relevant & (remaining_words == length)
            ]
            yield pa.record_batch(
                {
                    "question": np.append(hashes[is_relevant], request_hashes).view(
                        np.int64
                    )
                }
            )


def count_answers(
    max_words: int, asked: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield binned partial counts of the multi-word suffixes and left or right extensions requested in ``asked``.

    A false positive in the filter applies to every occurrence of that phrase, so any count produced is complete.
    """
    for batch in split_batches(batches, SUMMED_BYTES):
        tokenized = TokenizedBatch(batch)
        might_contain = asked.value.may_hold
        should_count = np.zeros((max_words + 1, len(tokenized.room)), bool)
        for length, starts, hashes in tokenized.phrases(max_words - 1, might_contain):
            to_extend = starts[might_contain(hashes ^ GROW)]
            should_count[length + 1, to_extend] = should_count[
                length + 1, np.maximum(to_extend - 1, 0)
            ] = True
            should_count[length, starts[might_contain(hashes ^ COUNT)]] = True
        partial_counts = []
        for length in range(2, max_words + 1):
            starts = np.flatnonzero(should_count[length])
            if len(starts := starts[tokenized.room[starts] >= length]):
                partial_counts.append(tokenized.count_with_hashes(starts, length))
        if partial_counts:
            counts, hashes = zip(*partial_counts)
            yield partition_counts(pa.concat_batches(counts), np.concatenate(hashes))
