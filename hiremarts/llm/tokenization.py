"""Batch-encode texts to token IDs using a vocabulary file from the ``tokenizers`` library."""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from hiremarts.llm import arrays

_JOINED_BYTES = 1024
_TEXT_BATCH_SIZE = 256

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BLANK, _LETTER = 1, 2


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation.

    A byte-level tokenizer never merges across pre-tokenization boundaries, so texts are split at guaranteed
    boundaries and each distinct chunk is encoded only once. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._by_chunks = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens.values()
            )
        )
        self._added = [token.content.encode() for token in added_tokens.values()]
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

        # A split is guaranteed where the preceding and following bytes share a flag.
        self._before, self._after = np.zeros((2, 256), np.uint8)
        self._before[list(b" \n")] = _BLANK
        self._before[list(ascii_letters.encode())] = _LETTER
        self._after[
            [byte for byte in range(0x21, 0x100) if byte not in _WHITESPACE_LEAD_BYTES]
        ] = _BLANK
        self._after[list(punctuation.encode())] |= _LETTER

    def encode(
        self, batches: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token IDs and per-text offsets for each batch of texts."""
        chunked = [self._chunks(texts) for texts in batches]
        dict_arrays = (
            pa.chunked_array([chunks for chunks, _ in chunked])
            .dictionary_encode()
            .chunks
        )
        ids, starts, lengths = self._encode_distinct(dict_arrays[-1].dictionary)
        for dict_array, (_, bounds) in zip(dict_arrays, chunked, strict=True):
            indices = dict_array.indices.to_numpy()
            yield ids[
                arrays.concat_ranges(starts[indices], lengths[indices])
            ], arrays.lengths_to_offsets(lengths[indices])[bounds]

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks. Return the chunks, including a trailing empty one, and the per-text offsets."""
        data, offsets = arrays.flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_chunks:
            content = data.tobytes()
            before, after = (
                np.frombuffer(content.translate(table), np.uint8)
                for table in (self._before, self._after)
            )
            flags = before[:-1] & after[1:]
            flags[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
            is_boundary[1:-1] = (flags != 0) & (data[:-1] != 0x20)
            is_boundary[:-2] |= flags == _BLANK
            if any(token in content for token in self._added):
                for start, end in zip(offsets[:-1], offsets[1:]):
                    is_boundary[start:end] &= not any(
                        token in content[start:end] for token in self._added
                    )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.binary_array(data, np.append(boundaries, len(data))).cast(
            pa.binary()
        ), np.searchsorted(boundaries, offsets)

    def _encode_distinct(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flattened token IDs and each chunk's start and length. Space-prefixed words are encoded in bulk."""
        data, offsets = arrays.flat_bytes(chunks)
        prefixes = (
            arrays.uint64_windows(data)[offsets[:-1]].view(np.uint8).reshape(-1, 8)
        )
        joinable = (
            (prefixes[:, 0] == 0x20)
            & (self._after[prefixes[:, 1]] != 0)
            & (np.diff(offsets) > 1)
            & self._by_chunks
        )

        data, offsets = arrays.flat_bytes(chunks.filter(joinable))
        group_starts = [
            start for start, _ in arrays.chunk_by_size(np.diff(offsets), _JOINED_BYTES)
        ]
        joined_ids, _ = self._encode_each(
            arrays.binary_array(data, offsets[[*group_starts, -1]])
        )
        other_ids, other_lengths = self._encode_each(chunks.filter(~joinable))

        starts, lengths = np.empty((2, len(chunks)), np.int32)
        bounds = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[joined_ids]), offsets
        )
        starts[joinable], lengths[joinable] = bounds[:-1], np.diff(bounds)
        starts[~joinable], lengths[~joinable] = (
            len(joined_ids) + arrays.lengths_to_offsets(other_lengths)[:-1],
            other_lengths,
        )
        return np.concatenate([joined_ids, other_ids]), starts, lengths

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            decoded = [
                text.decode(errors="replace")
                for text in texts.slice(start, _TEXT_BATCH_SIZE).to_pylist()
            ]
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    decoded, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            lengths += map(len, batch_ids)
        return np.concatenate(ids), np.array(lengths, np.int64)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per Python worker."""
    return Encoder(definition)
