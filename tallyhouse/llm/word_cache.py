"""Cache token IDs per distinct word, for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.ragged import RaggedArray

MAX_CACHE_SIZE = 650_000
MAX_CACHED_WORD_LENGTH = 40


class WordCache:
    """A bounded cache of token IDs for short words, kept for the lifetime of a Python worker.

    When full, it evicts the newest entries, since frequent words tend to be seen first. The worker is reused by other
    steps, so words and IDs are stored in two flat arrays; one object per entry would take several times the memory.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], Iterable[Sequence[int]]],
        capacity: int = MAX_CACHE_SIZE,
    ):
        self._encode = encode
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids(self, words: pa.Array) -> RaggedArray:
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        # Look up cached words in the batch's dictionary, rather than the reverse, to keep the hash table small.
        batch_indices = pc.index_in(self._words, dict_encoded.dictionary)
        hit_indices = batch_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(dict_encoded.dictionary)), hit_indices)
        new_words = dict_encoded.dictionary.take(miss_indices)
        new_ids = pa.array(
            self._encode(new_words.to_numpy(zero_copy_only=False).tolist()),
            self._ids.type,
        )
        token_ids = RaggedArray.of_lists(
            pa.concat_arrays([self._ids.filter(batch_indices.is_valid()), new_ids])
        )
        self._remember(new_words, new_ids)
        return token_ids.take(
            np.argsort(np.append(hit_indices, miss_indices))[
                dict_encoded.indices.to_numpy()
            ]
        )

    def _remember(self, words: pa.Array, token_ids: pa.Array) -> None:
        cacheable_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_LENGTH
        )[: self._capacity]
        max_retained = self._capacity - len(cacheable_indices)
        self._words = pa.concat_arrays(
            [self._words[:max_retained], words.take(cacheable_indices)]
        )
        self._ids = pa.concat_arrays(
            [self._ids[:max_retained], token_ids.take(cacheable_indices)]
        )
        # Arrow would otherwise hold on to the memory of the replaced arrays.
        pa.default_memory_pool().release_unused()
