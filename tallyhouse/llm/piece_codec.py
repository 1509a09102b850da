"""Encode text as SentencePiece token IDs and decode IDs back to text."""

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.llm.piece_model import SentencePieceModel
from tallyhouse.llm.ragged import RaggedArray, prefix_sums
from tallyhouse.llm.runtime import broadcast_file, map_column
from tallyhouse.llm.word_cache import WordCache


class SentencePieceCodec:
    """Tokenization column functions for one `.model` file. All operate row by row and require no shuffle.

    Unigram and BPE models produce the same IDs as the SentencePiece library, with three exceptions: a literal
    "▁" isn't treated as a space, consecutive unknown characters each get an ID, and user-defined pieces take no
    precedence over other pieces.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        self._model = broadcast_file(spark, model_path)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as token IDs, without BOS or EOS tokens. Null or empty text gives an empty array."""
        return map_column(
            partial(_encode, self._model), "array<int>", as_column(text).cast("binary")
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token IDs to text. The round trip is lossless if the model has byte fallback and no normalization.

        Null input decodes to an empty string. Control and out-of-vocabulary IDs are skipped. Invalid UTF-8 bytes are
        replaced with U+FFFD.
        """
        return map_column(partial(_decode, self._model), "string", as_column(ids))

    def encode_and_verify(self, text: ColumnOrName) -> Column:
        """Return a struct of `ids` and `round_trip` (whether they decode to the input), using one Python worker."""
        batch_func = partial(_encode_and_verify, self._model)
        return map_column(
            batch_func,
            "struct<ids: array<int>, round_trip: boolean>",
            as_column(text).cast("binary"),
        )


class _CodecTables:
    """The parsed model and its lookup tables, built once per Python worker."""

    def __init__(self, serialized: bytes):
        self.model = SentencePieceModel(serialized)
        self.cache = WordCache(
            lambda words: (self.model.best_ids(word.decode()) for word in words)
        )
        self.surfaces = pa.array([*self.model.surfaces, b""], pa.large_binary())

        # Two bytes that are never adjacent within a piece or a character always have a token boundary between them.
        piece_bytes = RaggedArray.of_bytes(pa.array(self.model.spellings))
        same_piece = np.diff(piece_bytes.rows()) == 0
        self.separates = np.ones((256, 256), bool)
        self.separates[
            piece_bytes.values[:-1][same_piece], piece_bytes.values[1:][same_piece]
        ] = False
        self.separates[:, 0x80:0xC0] = False


_get_codec_tables = lru_cache(maxsize=1)(_CodecTables)


def _encode(model: Broadcast, texts: pa.Array) -> pa.Array:
    """Encode texts, pre-splitting at guaranteed token boundaries so that each distinct word is tokenized only once."""
    tables = _get_codec_tables(model.value)
    normalized = [
        tables.model.normalized((text or b"").decode(errors="replace"))
        for text in texts.to_pylist()
    ]
    content = RaggedArray.of_bytes(pa.array(normalized, pa.large_string()))
    is_boundary = np.ones(len(content.values) + 1, bool)
    is_boundary[1:-1] = tables.separates[content.values[:-1], content.values[1:]]
    is_boundary[content.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    ids = tables.cache.ids(RaggedArray(content.values, boundaries).to_bytes())
    return ids.merged(np.searchsorted(boundaries, content.offsets)).to_lists()


def _encode_and_verify(model: Broadcast, texts: pa.Array) -> pa.Array:
    ids = _encode(model, texts)
    round_trip = pc.equal(_decode(model, ids).cast(texts.type), texts.fill_null(b""))
    return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])


def _decode(model: Broadcast, id_lists: pa.Array) -> pa.Array:
    tables = _get_codec_tables(model.value)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    sentinel_id = len(tables.surfaces) - 1
    pieces = RaggedArray.of_bytes(
        tables.surfaces.take(
            np.where((0 <= ids) & (ids < sentinel_id), ids, sentinel_id)
        )
    )
    texts = (
        pieces.merged(prefix_sums(id_lists.value_lengths().fill_null(0).to_numpy()))
        .to_bytes()
        .to_pylist()
    )
    return pa.array(
        [
            text.decode(errors="replace").removeprefix(tables.model.prefix)
            for text in texts
        ],
        pa.string(),
    )
