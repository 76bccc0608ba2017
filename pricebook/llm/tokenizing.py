"""Batch tokenization with a word-level cache, to avoid tokenizing the same word repeatedly."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_REMEMBERED_BYTES = 20 << 20
# The tokenizer needs a few hundred bytes of memory for each byte of text.
_TOKENIZE_BATCH_BYTES = 1 << 16
_PROBE_TEXT = " It's 12 o'clock,\tthe  café\r\nis open. \n"


class Encoder:
    """Encodes texts as binary-packed token ids of type ``id_type``. No special tokens are added.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids, so only uncached words
    are tokenized. Otherwise, texts are tokenized whole.
    """

    def __init__(self, definition: str, id_type: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        text_ids, *word_ids = self._tokenize(
            pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()])
        ).to_pylist()
        self._drops_white_space = text_ids == b"".join(word_ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Null texts are treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._drops_white_space:
            return self._tokenize(texts)
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = pa.ListArray.from_arrays(
            words.offsets,
            self._ids_of_words(dict_encoded.dictionary).take(dict_encoded.indices),
        )
        while self._words.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries.
            num_retained = len(self._words) * 7 // 8
            self._words, self._word_ids = (
                self._words[:num_retained],
                self._word_ids[:num_retained],
            )
        return pc.binary_join(ids, b"")

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of each word, tokenizing and caching any cache misses.

        Cached words are looked up in ``distinct_words``, rather than the reverse, to keep the hash table small.
        """
        batch_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._tokenize(distinct_words.take(misses))]
        )
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        return self._word_ids.take(cache_indices)

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        id_type = np.dtype(self._id_type)
        for batch_slice in slices_by_bytes(texts, _TOKENIZE_BATCH_BYTES):
            decoded = [
                text.decode(errors="replace")
                for text in texts[batch_slice].cast(pa.binary()).to_numpy(False)
            ]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings],
                pa.list_(pa.from_numpy_dtype(id_type)),
            )
            offsets = pa.py_buffer(ids.offsets.to_numpy() * id_type.itemsize)
            chunks.append(
                pa.Array.from_buffers(
                    pa.binary(), len(ids), [None, offsets, ids.values.buffers()[1]]
                )
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def shared_encoder(definition: str, id_type: str) -> Encoder:
    """Return the encoder reused across a worker process's tasks, single-threaded by default as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, id_type)


def slices_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices of at most ``batch_bytes`` bytes, not counting each slice's last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    _, starts = np.unique(
        (lengths.cumsum() - lengths) // batch_bytes, return_index=True
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )
