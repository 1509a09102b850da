"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.runtime import (
    Batches,
    broadcast_file,
    select_id_and_text,
    map_batches,
)
from tallyhouse.llm.word_cache import WordCache


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    piece_length: int,
    uncased_words: bool = False,
) -> DataFrame:
    """Encode each full text without special tokens, append `eos_id`, and split the ids into pieces of `piece_length`.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `ids` as little-endian 32-bit integers. Only a document's last piece can be shorter. A null or empty text yields
    just `eos_id`. Rows are encoded independently, including those with null or duplicate ids.

    Args:
        tokenizer_path: Path to a JSON file in the `tokenizers` library format.
        uncased_words: Whether the tokenizer lowercases, drops whitespace, and encodes each run of letters
            independently. If so, each distinct word is encoded only once, which is many times faster.
    """
    tokenizer_broadcast = broadcast_file(docs.sparkSession, tokenizer_path)
    tokenize = partial(
        _tokenize_batches, tokenizer_broadcast, uncased_words, eos_id, piece_length
    )
    return map_batches(
        select_id_and_text(docs),
        tokenize,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenize_batches(
    tokenizer_broadcast: Broadcast,
    uncased_words: bool,
    eos_id: int,
    piece_length: int,
    batches: Batches,
) -> Batches:
    encode = _build_encoder(tokenizer_broadcast.value, uncased_words)
    for batch in batches:
        encoded = encode(batch["text"])
        ids = np.insert(encoded.values, encoded.offsets[1:], eos_id)
        doc_lengths = encoded.lengths + 1
        piece_indices = RaggedArray.of_ranges(0, -(-doc_lengths // piece_length))
        starts = piece_indices.values * piece_length
        lengths = np.minimum(piece_indices.spread(doc_lengths) - starts, piece_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(piece_indices.rows()),
                "piece": piece_indices.values.astype(np.int32),
                "start": starts,
                "length": lengths,
                "ids": RaggedArray.of_lengths(ids, lengths).to_bytes(),
            }
        )


@lru_cache(maxsize=1)
def _build_encoder(
    tokenizer_json: bytes, uncased_words: bool
) -> Callable[[pa.Array], RaggedArray]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if uncased_words:
        return partial(
            _encode_by_word, WordCache(partial(_iter_word_token_ids, tokenizer))
        )
    return partial(_encode_by_text, tokenizer)


def _encode_by_text(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    ids = [
        _ids_of(tokenizer, text) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return RaggedArray.of_lists(pa.array(ids, pa.list_(pa.int32())))


def _encode_by_word(cache: WordCache, texts: pa.Array) -> RaggedArray:
    """Encode via the word cache. A period or comma after an ASCII letter starts a new word, to reduce cache misses."""
    text_bytes = RaggedArray.of_bytes(texts)
    split_positions = np.flatnonzero(
        (text_bytes.values == ord(".")) | (text_bytes.values == ord(","))
    )
    prev_lower = text_bytes.values[split_positions - 1] | 0x20
    split_positions = split_positions[
        (ord("a") <= prev_lower) & (prev_lower <= ord("z"))
    ]
    offsets = text_bytes.offsets + np.searchsorted(split_positions, text_bytes.offsets)
    spaced = RaggedArray(
        np.insert(text_bytes.values, split_positions, ord(" ")), offsets
    )
    words = pc.ascii_split_whitespace(spaced.to_bytes().view(pa.string()))
    return cache.ids(words.flatten()).merged(words.offsets.to_numpy())


def _iter_word_token_ids(
    tokenizer: Tokenizer, words: list[bytes]
) -> Iterator[list[int]]:
    """Yield the token ids of each word.

    Words with only ASCII letters skip normalization and pre-tokenization, which take two thirds of the encoding time.
    """
    tokenize = tokenizer.model.tokenize
    for word in words:
        yield (
            [token.id for token in tokenize(word.lower().decode())]
            if word.isalpha()
            else _ids_of(tokenizer, word)
        )


def _ids_of(tokenizer: Tokenizer, text: bytes) -> list[int]:
    return tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )[0].ids
